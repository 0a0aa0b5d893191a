"""Price-shock episodes (gaps and islands per series) and Kaplan-Meier survival curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.prices import SERIES


def shock_episodes(accepted: DataFrame, steps: int = 7, threshold: float = 0.15, series=SERIES) -> DataFrame:
    """Maximal runs of shock rows per series (return over ``steps`` rows >= threshold).

    Date gaps do not break a run. end_date is the last shock row; event_observed = 1 when the
    series has a later row (the episode ended), else 0 (censored). Two windows on one
    partitioning (one shuffle), then one aggregate per island.
    """
    w = Window.partitionBy(*series).orderBy("arrival_date")
    price = F.col("modal_price")
    flagged = accepted.select(
        *series, "arrival_date",
        F.coalesce(price / F.lag(price, steps).over(w) - 1 >= threshold, F.lit(False)).alias("is_shock"),
        F.lead("arrival_date").over(w).isNotNull().alias("has_next"))
    starts = F.col("is_shock") & ~F.coalesce(F.lag("is_shock").over(w), F.lit(False))
    islands = flagged.withColumn(
        "island", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = (islands.where("is_shock").groupBy(*series, "island")
                .agg(F.min("arrival_date").alias("start_date"), F.max("arrival_date").alias("end_date"),
                     F.max_by("has_next", "arrival_date").alias("_ended")))
    return episodes.select(*series, "start_date", "end_date",
                           (F.date_diff("end_date", "start_date") + 1).cast("int").alias("duration_days"),
                           F.col("_ended").cast("int").alias("event_observed"))


def kaplan_meier(episodes: DataFrame, by=(), duration: str = "duration_days",
                 event: str = "event_observed") -> DataFrame:
    """Survival curve per group: a time-0 row, then one row per distinct duration.

    Episodes collapse to per-duration counts first; the distinct durations of a group are bounded
    by the observation span, so the running sums and products run over a small table. The time-0
    row is emitted beside each group's first duration, so the episodes are computed once.
    """
    by = list(by)
    d = episodes.where(F.col(duration) > 0).select(*by, F.col(duration).cast("double").alias("time"),
                                                   F.col(event).alias("e"))
    counts = d.groupBy(*by, "time").agg(F.count_if(F.col("e") == 1).alias("events"),
                                        F.count_if(F.col("e") == 0).alias("censored"),
                                        F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ordered = group.orderBy("time")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(group)
    curve = counts.select(
        *by, "time", "events", "censored", total.alias("_total"),
        (total - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("at_risk"),
        F.row_number().over(ordered).alias("_rn"))
    curve = curve.withColumn("_factor", 1 - F.col("events") / F.col("at_risk"))
    curve = curve.withColumn("survival_probability",
                             F.product("_factor").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    row = F.struct(F.col("time"), F.col("at_risk").cast("bigint").alias("at_risk"),
                   F.col("events").cast("bigint").alias("events"),
                   F.col("censored").cast("bigint").alias("censored"), F.col("survival_probability"))
    start = F.struct(F.lit(0.0).alias("time"), F.col("_total").cast("bigint").alias("at_risk"),
                     F.lit(0).cast("bigint").alias("events"), F.lit(0).cast("bigint").alias("censored"),
                     F.lit(1.0).alias("survival_probability"))
    rows = F.when(F.col("_rn") == 1, F.array(start, row)).otherwise(F.array(row))
    return curve.select(*by, F.explode(rows).alias("_r")).select(*by, "_r.*")
