"""Session helpers: a configured SparkSession and the shared folders a job may write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew handling,
# Arrow for the few pandas-backed steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` entries win over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table warehouse, storage every executor of the cluster can reach."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    When a local session names none, a folder under the warehouse is registered instead; on a
    cluster that is an error, as a folder of one machine would not do.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = os.path.join(warehouse_dir(spark), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Default location for a job's written tables and reports, under the warehouse."""
    return os.path.join(warehouse_dir(spark), "marketlens", *parts)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for a job's durable outputs or state."""
    return os.path.join(checkpoint_dir(spark), *parts)


def fresh_folder(base: str) -> str:
    """A new, never-used folder name under ``base`` for one run's outputs.

    Jobs write each run into its own folder instead of overwriting an existing path, so nothing
    that a previous run or another job left behind is ever deleted; readers pick the latest run.
    """
    import datetime as dt
    import uuid

    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(base, f"run-{stamp}-{uuid.uuid4().hex[:8]}")
