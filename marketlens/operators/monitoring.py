"""Delayed-outcome monitoring: match logged forecasts to realised outcomes and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordered import kth_smallest
from marketlens.functions.cleaning import finite_or_null

OUTCOME_KEY = ("market", "commodity", "target_date")


def unique_predictions(log: DataFrame) -> DataFrame:
    """Each prediction_id once (logging retries repeat identical rows)."""
    return log.dropDuplicates(["prediction_id"])


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per key: the latest recorded_at, ties to the larger outcome_id."""
    order = F.struct("recorded_at", "outcome_id")
    payload = F.struct("outcome_id", "actual_price", "actual_shock", "recorded_at")
    return (outcomes.groupBy(*OUTCOME_KEY).agg(F.max_by(payload, order).alias("_o"))
            .select(*OUTCOME_KEY, "_o.*"))


def match_predictions(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Predictions joined to the latest outcome of their key; unusable prices left out."""
    matched = unique_predictions(log).join(latest_outcomes(outcomes), list(OUTCOME_KEY), "inner")
    return matched.where(finite_or_null("actual_price").isNotNull()
                         & finite_or_null("predicted_price").isNotNull())


def slice_report(matched: DataFrame, by: str = "market", min_rows: int = 10) -> DataFrame:
    """Per-group model MAE against the no-change forecast; groups under ``min_rows`` absent."""
    return (matched.groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(F.col("actual_price") - F.col("predicted_price"))).alias("model_mae"),
                 F.avg(F.abs(F.col("actual_price") - F.col("current_price"))).alias("baseline_mae"))
            .where(F.col("rows") >= min_rows)
            .withColumn("model_beats_baseline", F.coalesce(F.col("model_mae") < F.col("baseline_mae"), F.lit(False))))


def conformal_radius(residuals: DataFrame, value_col: str = "residual", coverage: float = 0.9) -> DataFrame:
    """Split-conformal radius: the residual at 0-based position ceil(level * (n - 1)) with
    level = min(1, ceil((n + 1) * c) / n). One row: n, level, radius."""
    if not 0.5 < coverage < 1:
        raise ValueError("coverage must lie strictly between 0.5 and 1")

    def level(n):
        return F.least(F.lit(1.0), F.ceil((n + 1) * F.lit(coverage)) / n)

    def rank(n):
        return F.ceil(level(n) * (n - 1)).cast("bigint") + 1

    return kth_smallest(residuals, value_col, rank).select("n", level(F.col("n")).alias("level"),
                                                           F.col("value").alias("radius"))


def interval_coverage(matched: DataFrame, nominal: float = 0.9) -> DataFrame:
    inside = (F.col("prediction_lower_90") <= F.col("actual_price")) & (F.col("actual_price") <= F.col("prediction_upper_90"))
    return (matched.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.coalesce(inside, F.lit(False)).cast("double")).alias("coverage"),
                 F.avg(F.col("prediction_upper_90") - F.col("prediction_lower_90")).alias("mean_width"))
            .withColumn("nominal_coverage", F.lit(float(nominal))))


def daily_mean_trend(matched: DataFrame) -> DataFrame:
    return (matched.groupBy("target_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("actual_price").alias("mean_actual_price"),
                 F.avg("predicted_price").alias("mean_predicted_price"),
                 F.avg("current_price").alias("mean_baseline_price"),
                 F.avg("prediction_lower_90").alias("mean_lower_90"),
                 F.avg("prediction_upper_90").alias("mean_upper_90")))


def probability_histogram(scored: DataFrame, bins: int = 30, p: str = "shock_probability",
                          y: str = "actual_shock") -> DataFrame:
    """Counts per (class, equal-width bin) of probabilities in [0, 1]; 1.0 falls in the last bin."""
    prob = F.col(p)
    b = F.least(F.floor(prob * bins).cast("int"), F.lit(bins - 1))
    return (scored.where(prob.between(0.0, 1.0))
            .groupBy(F.col(y).alias("actual_shock"), b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("actual_shock", "bin", (F.col("bin") / bins).alias("bin_start"),
                    ((F.col("bin") + 1) / bins).alias("bin_end"), "rows"))


def top_risk(log: DataFrame, top: int = 20) -> DataFrame:
    return (unique_predictions(log).where(F.col("shock_probability").isNotNull())
            .orderBy(F.desc("shock_probability"), F.asc("prediction_id")).limit(top)
            .select("prediction_id", "market", "commodity", "target_date", "shock_probability",
                    "predicted_price", "anomaly_score"))


def outcome_corrections(outcomes: DataFrame) -> DataFrame:
    """Outcome keys recorded more than once, with the first and latest values."""
    first_order = F.struct("recorded_at", F.col("outcome_id"))
    last_order = F.struct("recorded_at", "outcome_id")
    first_row = F.min_by(F.struct("actual_price", "actual_shock"), first_order)
    last_row = F.max_by(F.struct("actual_price", "actual_shock"), last_order)
    g = (outcomes.groupBy(*OUTCOME_KEY)
         .agg(F.count(F.lit(1)).alias("recordings"), F.min("recorded_at").alias("first_recorded_at"),
              F.max("recorded_at").alias("last_recorded_at"), first_row.alias("_f"), last_row.alias("_l"))
         .where(F.col("recordings") > 1))
    return g.select(*OUTCOME_KEY, "recordings", "first_recorded_at", "last_recorded_at",
                    F.col("_f.actual_price").alias("first_actual_price"),
                    F.col("_l.actual_price").alias("latest_actual_price"),
                    (F.col("_l.actual_price") - F.col("_f.actual_price")).alias("price_change"),
                    F.coalesce(~F.col("_f.actual_shock").eqNullSafe(F.col("_l.actual_shock")), F.lit(False))
                    .alias("shock_changed"))


def horizon_accuracy(matched: DataFrame) -> DataFrame:
    """Per model version and forecast horizon: model MAE against the no-change and the
    recent-median forecasts logged with each prediction."""
    y = F.col("actual_price")
    return (matched.groupBy("model_version", "horizon_days")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(y - F.col("predicted_price"))).alias("model_mae"),
                 F.avg(F.abs(y - F.col("current_price"))).alias("no_change_mae"),
                 F.avg(F.abs(y - F.col("recent_median_price"))).alias("recent_median_mae"))
            .withColumn("model_beats_baselines", F.coalesce(
                (F.col("model_mae") < F.col("no_change_mae")) & (F.col("model_mae") < F.col("recent_median_mae")),
                F.lit(False))))
