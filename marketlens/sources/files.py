"""Landed files: what a folder holds, with sizes and SHA-256 checksums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20


def snapshot_manifest(files: DataFrame, source_name: str, license_name: str, is_synthetic: bool = False,
                      id_col: str = "image_id", name_col: str = "file_name", content_col: str = "content",
                      time_col: str = "captured_at") -> DataFrame:
    """One row per file: id, name, byte size, SHA-256 (lower-case hex), retrieval time and
    provenance parameters."""
    return files.select(F.col(id_col), F.col(name_col), F.length(content_col).cast("bigint").alias("size_bytes"),
                        F.sha2(F.col(content_col), 256).alias("sha256"), F.col(time_col).alias("retrieved_at"),
                        F.lit(source_name).alias("source_name"), F.lit(license_name).alias("license_name"),
                        F.lit(bool(is_synthetic)).alias("is_synthetic"))


def storage(path: str):
    """The pyarrow file system that holds ``path``, and the path inside it."""
    from pyarrow import fs

    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def list_files(path: str) -> list[str]:
    """Paths of the files in a folder, or of the one file. Hidden ones are left out, empty ones are not."""
    from pyarrow import fs

    system, inside = storage(path)
    one = system.get_file_info(inside)
    found = [one] if one.is_file else system.get_file_info(fs.FileSelector(inside))
    start = "" if path.startswith(("file:", "/")) else path.rstrip("/").removesuffix(inside.rstrip("/"))
    return sorted(start + f.path for f in found if f.is_file and not f.base_name.startswith(("_", ".")))


def open_stream(path: str):
    """A file of any storage that executors reach, read from its start."""
    system, inside = storage(path)
    return system.open_input_stream(inside, compression=None)


def chunks(path: str) -> Iterator[bytes]:
    """The content of a file in pieces of bounded size."""
    with open_stream(path) as stream:
        while piece := stream.read(CHUNK_BYTES):
            yield piece


def describe_files(spark: SparkSession, path: str, describe: Callable[[str], tuple], fields: str) -> DataFrame:
    """``path`` of each file in a folder (or of the one file) with the ``fields`` that ``describe`` finds.

    Only the names are listed here; tasks open the files.
    """
    def run(batches) -> Iterator:
        import pandas as pd

        for batch in batches:
            yield pd.DataFrame([(p, *describe(p)) for p in batch["path"]], columns=names)

    names = ["path", *(f.split()[0] for f in fields.split(", "))]
    listed = spark.createDataFrame([(p,) for p in list_files(path)], "path string")
    return listed.repartition(spark.sparkContext.defaultParallelism, "path").mapInPandas(run, f"path string, {fields}")


def size_and_digest(path: str) -> tuple[int, str]:
    """Bytes and SHA-256 of a file, which is never held whole."""
    from hashlib import sha256

    total, digest = 0, sha256()
    for piece in chunks(path):
        total += len(piece)
        digest.update(piece)
    return total, digest.hexdigest()


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """``path, size_bytes, sha256`` of every file of a folder; files may be of any size."""
    return describe_files(spark, path, size_and_digest, "size_bytes long, sha256 string")
