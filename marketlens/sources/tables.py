"""Access to the landed Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Column pruning and filters reach the scan lazily."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))

