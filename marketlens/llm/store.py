"""Files in the session's shared folder, written and read by tasks on any executor."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketlens.session import checkpoint_dir, fresh_folder


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name for one run below the shared checkpoint folder."""
    checkpoint_dir(spark)
    return fresh_folder(f"{spark.sparkContext.getCheckpointDir()}/{purpose}")


def file_system(path: str):
    """The pyarrow file system that holds ``path`` and the path inside it."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def create_file(path: str):
    """An output stream to a new file, its folder made first."""
    system, inside = file_system(path)
    system.create_dir(inside.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inside, compression=None)


def open_file(path: str):
    """A seekable file for range reads."""
    system, inside = file_system(path)
    return system.open_input_file(inside)
