"""Running totals and order statistics over a global order without a single-task window.

An unpartitioned ``Window.orderBy`` moves every row to one task. Instead, rows (already reduced
to one per distinct ordered value) are dealt into ranges of (group, value) by Spark's range
partitioning; each range runs its own window and adds the totals of the ranges before it. The
only small table is that of totals: at most one row per partition and one per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize


def prefix_sums(df: DataFrame, order_col: str, sum_cols, by=(), ranges: int | None = None) -> DataFrame:
    """Add ``cum_<c>``, the inclusive running sum of each column in ascending ``order_col`` order
    within each ``by`` group, and ``total_<c>``, its sum over the group.

    ``order_col`` must be unique within a group. The dealt rows are written once, as both the
    totals and the rows themselves are read from them, so pass a reduced frame. ``ranges`` sets
    the number of ranges; by default Spark chooses it as for any shuffle.
    """
    by, order = list(by), [*by, order_col]
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    dealt = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    sums = dealt.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in sum_cols])
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "_range", *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}")
                                           for c in sum_cols],
                          *[F.sum(f"_sum_{c}").over(group).alias(f"total_{c}") for c in sum_cols])
    inside = Window.partitionBy(*by, "_range").orderBy(order_col)
    return dealt.join(offsets, [*by, "_range"]).select(
        *df.columns, *[(F.sum(c).over(inside) + F.col(f"_before_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[f"total_{c}" for c in sum_cols])


def value_counts(df: DataFrame, value_col: str, by=()) -> DataFrame:
    """(by..., value, count) for the non-null values: ties collapse before any ordering."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("count")))


def ranked_values(df: DataFrame, value_col: str, by=(), ranges: int | None = None,
                  count_col: str | None = None) -> DataFrame:
    """Distinct values with ``count``, ``cum_count`` (rows <= value) and ``n`` (rows in the group)."""
    counts = (value_counts(df, value_col, by) if count_col is None
              else df.select(*by, value_col, F.col(count_col).alias("count")))
    return prefix_sums(counts, value_col, ["count"], by, ranges).withColumnRenamed("total_count", "n")


def order_statistics(ranked: DataFrame, value_col: str, rank_expr, by=()) -> DataFrame:
    """Rows (by..., n, value, _k) for 1-based ranks ``_k``; ``rank_expr(n)`` gives an array of ranks.

    Each distinct value emits the requested ranks that fall in (cum_count - count, cum_count].
    """
    lo = F.col("cum_count") - F.col("count")
    hits = F.filter(rank_expr(F.col("n")), lambda k: (k > lo) & (k <= F.col("cum_count")))
    return ranked.select(*by, "n", F.col(value_col), F.explode(hits).alias("_k"))


def kth_smallest(df: DataFrame, value_col: str, k_expr, by=(), ranges: int | None = None) -> DataFrame:
    """The k-th smallest non-null ``value`` per group, with ``k`` and the group size ``n``;
    ``k_expr(n)`` maps the group size to k."""
    stats = order_statistics(ranked_values(df, value_col, by, ranges), value_col, lambda n: F.array(k_expr(n)), by)
    return stats.select(*by, F.col(value_col).alias("value"), F.col("_k").alias("k"), "n")


def exact_quantiles(df: DataFrame, value_col: str, probs, by=(), ranges: int | None = None,
                    count_col: str | None = None) -> DataFrame:
    """Linear-interpolation quantiles (position q(n-1), 0-based) per group, one column per prob:
    ``q_<i>``. Exact, and no group's values are ever gathered in one place. With ``count_col``,
    ``df`` already holds one row per distinct value with its count."""
    def position(q, n):
        return F.lit(float(q)) * (n - 1)

    def ranks(n):
        return F.array_distinct(F.array(*[step(position(q, n)).cast("bigint") + 1 for q in probs for step in (F.floor, F.ceil)]))

    stats = order_statistics(ranked_values(df, value_col, by, ranges, count_col), value_col, ranks, by)
    at = stats.groupBy(*by, "n").agg(F.map_from_entries(F.collect_list(F.struct("_k", value_col))).alias("_m"))
    return at.select(*by, "n", *[interpolated("_m", position(q, F.col("n"))).alias(f"q_{i}") for i, q in enumerate(probs)])


def interpolated(values_by_rank: str, position):
    """The value at a 0-based fractional position, from a map of 1-based ranks to values."""
    low, high = (F.col(values_by_rank)[step(position).cast("bigint") + 1] for step in (F.floor, F.ceil))
    return low + (high - low) * (position - F.floor(position))
