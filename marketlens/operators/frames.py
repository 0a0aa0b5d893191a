"""Small structural helpers shared by operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a cross join.

    The rows are stacked with ``unionByName`` (missing columns null) and collapsed by one global
    aggregate taking each column's non-null value.
    """
    columns = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail with the sorted list of missing columns."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def materialize(df: DataFrame) -> DataFrame:
    """Write a reduced intermediate that several branches of a plan read, cutting its lineage.

    Uses a reliable checkpoint in the session's shared checkpoint folder, so the branches read
    the written files instead of recomputing the upstream scan, and a lost executor does not
    force the upstream work to run again.
    """
    from marketlens.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
