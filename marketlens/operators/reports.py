"""Descriptive reports over accepted observations: coverage, readiness, profiles and summaries.

All are single grouped aggregations (partial aggregation map-side, one shuffle on the group key)
or one window pass on a series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize, merge_single_rows
from marketlens.sources.prices import KEY, PRICE_COLUMNS, SERIES

# Minimum distinct dates for a series to support lagged training, and for a dataset to be used.
ELIGIBLE_DATES = 90
MIN_ELIGIBLE_SERIES = 2

AUDIT_COLUMNS = ("state", "district", "market", "commodity", "variety", "grade", "arrival_date",
                 "min_price", "max_price", "modal_price", "arrival_quantity")


def series_coverage(accepted: DataFrame, min_dates: int = ELIGIBLE_DATES) -> DataFrame:
    """History length per (state, district, market, commodity); variety is pooled."""
    return (accepted.groupBy("state", "district", "market", "commodity")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("arrival_date").alias("unique_dates"),
                 F.min("arrival_date").alias("first_date"),
                 F.max("arrival_date").alias("last_date"))
            .withColumn("eligible", F.col("unique_dates") >= min_dates))


def readiness(accepted: DataFrame, coverage: DataFrame, min_dates: int = ELIGIBLE_DATES,
              min_series: int = MIN_ELIGIBLE_SERIES) -> DataFrame:
    """One row deciding whether the data can train a model, with reasons when it cannot."""
    overall = accepted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("arrival_date").alias("unique_dates"),
        F.count_distinct("market").alias("markets"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"))
    eligible = coverage.agg(F.count_if("eligible").alias("eligible_series"))
    row = merge_single_rows(overall, eligible)
    dates_ok = F.col("unique_dates") >= min_dates
    series_ok = F.col("eligible_series") >= min_series
    reasons = F.filter(F.array(
        F.when(~dates_ok, F.format_string(
            f"dataset has %d distinct dates; at least {min_dates} are needed", F.col("unique_dates"))),
        F.when(~series_ok, F.format_string(
            f"%d series have at least {min_dates} dates; at least {min_series} are needed",
            F.col("eligible_series")))), lambda x: x.isNotNull())
    return row.select("rows", "unique_dates", "markets", "first_date", "last_date",
                      F.col("eligible_series").cast("bigint").alias("eligible_series"),
                      (dates_ok & series_ok).alias("ready"), reasons.alias("reasons"))


def column_audit(accepted: DataFrame, columns=AUDIT_COLUMNS) -> DataFrame:
    """Rows, missing values and distinct values per column."""
    row = accepted.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_missing_{i}") for i, c in enumerate(columns)],
        *[F.count_distinct(c).alias(f"_distinct_{i}") for i, c in enumerate(columns)])
    stacked = row.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_missing_{i}").alias("missing"),
                 F.col(f"_distinct_{i}").alias("distinct_values"))
        for i, c in enumerate(columns)])).alias("s"))
    return stacked.select(
        "s.column_name", F.col("_rows").alias("rows"), "s.missing",
        (F.col("s.missing") / F.col("_rows")).alias("missing_share"), "s.distinct_values")


def describe_prices(accepted: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per price column.

    Quartiles come from the distributed ordered-prefix primitive over per-value counts, so no
    task gathers a column's distinct values."""
    from marketlens.operators.ordered import exact_quantiles

    counts = materialize(accepted.unpivot([], list(columns), "column_name", "value")
                         .where(F.col("value").isNotNull())
                         .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    means = counts.groupBy("column_name").agg(F.sum("n").alias("count"),
                                               (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
                                               F.min("value").alias("min"), F.max("value").alias("max"))
    spread = (counts.join(means.select("column_name", "mean", "count"), "column_name").groupBy("column_name")
              .agg(F.sqrt(F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2)
                          / F.nullif(F.first("count") - 1, F.lit(0))).alias("std")))
    moments = means.join(spread, "column_name")
    quartiles = exact_quantiles(counts, "value", [0.25, 0.5, 0.75], by=["column_name"], count_col="n")
    return (moments.join(quartiles, "column_name")
            .select("column_name", "count", "mean", "std", "min", F.col("q_0").alias("p25"),
                    F.col("q_1").alias("p50"), F.col("q_2").alias("p75"), "max"))


def latest_per_series(accepted: DataFrame) -> DataFrame:
    """The most recent observation of each series."""
    payload = F.struct("grade", "arrival_date", "min_price", "max_price", "modal_price", "arrival_quantity")
    return (accepted.groupBy(*SERIES)
            .agg(F.max_by(payload, F.col("arrival_date")).alias("_r"))
            .select(*SERIES, "_r.*"))


def rolling_mean_by_market(accepted: DataFrame, rows: int = 7) -> DataFrame:
    """Mean modal price over the current and previous ``rows - 1`` observations per market and
    commodity, ordered by date then state, district and variety."""
    order = Window.partitionBy("market", "commodity").orderBy("arrival_date", "state", "district", "variety")
    return accepted.select("state", "district", "market", "commodity", "variety", "arrival_date", "modal_price",
                           F.avg("modal_price").over(order.rowsBetween(-(rows - 1), 0)).alias(f"rolling_mean_{rows}_observations"))


def price_long_form(accepted: DataFrame) -> DataFrame:
    """One row per observation and price kind."""
    return accepted.unpivot(list(KEY), list(PRICE_COLUMNS), "price_kind", "price")


def monthly_summary(accepted: DataFrame) -> DataFrame:
    return (accepted.groupBy("market", "commodity",
                             F.date_format("arrival_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.avg("modal_price").alias("mean_modal_price"),
                 F.min("modal_price").alias("minimum_modal_price"),
                 F.max("modal_price").alias("maximum_modal_price")))


def widest_spread(accepted: DataFrame, min_rows: int = 30) -> DataFrame:
    return (accepted.groupBy("state", "market")
            .agg(F.avg(F.col("max_price") - F.col("min_price")).alias("average_price_spread"),
                 F.count(F.lit(1)).alias("observations"))
            .where(F.col("observations") >= min_rows))


def market_table_top(accepted: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` markets by observation count (ties by state, market) with rounded mean price."""
    return (accepted.groupBy("state", "market")
            .agg(F.count(F.lit(1)).alias("rows"), F.round(F.avg("modal_price"), 2).alias("mean_price"))
            .orderBy(F.desc("rows"), F.asc_nulls_first("state"), F.asc_nulls_first("market"))
            .limit(top))


def market_coverage(accepted: DataFrame) -> DataFrame:
    """Rows, date range and exact median modal price per market, in one grouped pass: a market's
    buffer holds its distinct prices with their counts."""
    return (accepted.groupBy("state", "market")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("arrival_date").alias("first_date"),
                 F.max("arrival_date").alias("last_date"), F.percentile("modal_price", 0.5).alias("median_price")))


def market_profiles(accepted: DataFrame) -> DataFrame:
    """Price level, volatility of row-to-row returns, size and arrivals per market.

    Returns follow the market's own rows (all commodities) ordered by date, district, commodity
    and variety, in one sorted pass per market. Groups with any undefined statistic are dropped.
    """
    order = Window.partitionBy("market").orderBy("arrival_date", "district", "commodity", "variety", "state")
    returns = accepted.select("state", "market", "modal_price", "arrival_quantity",
                              (F.col("modal_price") / F.lag("modal_price").over(order) - 1).alias("daily_return"))
    return (returns.groupBy("state", "market")
            .agg(F.avg("modal_price").alias("mean_price"),
                 F.stddev_samp("daily_return").alias("price_volatility"),
                 F.count(F.lit(1)).alias("observation_count"),
                 F.avg("arrival_quantity").alias("mean_arrivals"))
            .dropna(subset=["mean_price", "price_volatility", "observation_count", "mean_arrivals"]))


def approx_monthly_medians(accepted: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Monthly median modal price per commodity from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most n/accuracy), so the
    aggregate never holds a group's values; the result is always an observed price.
    """
    return (accepted.groupBy("commodity", F.date_format("arrival_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("modal_price", 0.5, accuracy).alias("approx_median_modal_price")))


def series_gaps(accepted: DataFrame) -> DataFrame:
    """Per series: rows, first and last date, the longest run of calendar days between two
    consecutive reports, and the share of calendar days in its span that were reported."""
    w = Window.partitionBy(*SERIES).orderBy("arrival_date")
    gaps = accepted.select(*SERIES, "arrival_date",
                           F.date_diff("arrival_date", F.lag("arrival_date").over(w)).alias("gap"))
    out = gaps.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows"), F.min("arrival_date").alias("first_date"),
                                    F.max("arrival_date").alias("last_date"),
                                    F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"))
    span = F.date_diff("last_date", "first_date") + 1
    return out.withColumn("longest_gap_days", F.col("longest_gap_days").cast("int")) \
              .withColumn("reported_share", F.col("rows") / span)
