"""Monitoring jobs over the prediction log and delayed realised outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import metrics, monitoring
from marketlens.operators.frames import materialize
from marketlens.operators.metrics import regression_aggregates
from marketlens.sources.tables import read_table

LOG_COLUMNS = ("prediction_id", "model_version", "issued_at", "logged_at", "state", "market", "commodity",
               "origin_date", "target_date", "horizon_days", "current_price", "predicted_price",
               "prediction_lower_90", "prediction_upper_90", "recent_median_price", "shock_probability",
               "anomaly_score")


class NoMatchError(RuntimeError):
    """No logged prediction matches a realised outcome."""


def matched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction once, joined to the latest realised outcome of its key."""
    log = read_table(spark, data_dir, "prediction_log")
    outcomes = read_table(spark, data_dir, "realised_outcomes")
    return monitoring.match_predictions(log, outcomes)


def monitor_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy on predictions matched to their delayed outcomes; fails on no match."""
    matched = matched_predictions(spark, data_dir)
    report = matched.agg(*regression_aggregates(F.col("actual_price"), F.col("predicted_price")))
    report = report.select(F.col("rows").alias("matched_predictions"), "mae", "rmse", "mape", "r2")
    # One distributed pass computes the one-row report; the no-match check reads that row.
    row = report.collect()[0]
    if row["matched_predictions"] == 0:
        raise NoMatchError("no logged prediction matches a realised outcome")
    return spark.createDataFrame([row], report.schema)


def slice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets (10+ matched rows) with model MAE against the no-change forecast."""
    return monitoring.slice_report(matched_predictions(spark, data_dir))


def conformal_radius(spark: SparkSession, data_dir: str, coverage: float = 0.9) -> DataFrame:
    """Split-conformal radius for the given coverage from matched absolute residuals."""
    matched = matched_predictions(spark, data_dir)
    residuals = matched.select(F.abs(F.col("actual_price") - F.col("predicted_price")).alias("residual"))
    residuals = residuals.where(~F.isnan("residual") & (F.col("residual") != float("inf")))
    result = monitoring.conformal_radius(residuals, "residual", coverage)
    rows = result.collect()
    if not rows:
        raise ValueError("no finite residuals to calibrate an interval")
    return spark.createDataFrame(rows, result.schema)


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of realised prices inside the logged 90 % intervals, per model version."""
    return monitoring.interval_coverage(matched_predictions(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_predictions(spark, data_dir).where(F.col("shock_probability").isNotNull())


def shock_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics, ranking quality and calibration of logged shock probabilities."""
    return metrics.classification_report(_scored(spark, data_dir), "actual_shock", "shock_probability", 0.5)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert threshold among 0.10 ... 0.90 with the best F1."""
    return metrics.best_f1_threshold(_scored(spark, data_dir))


def daily_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of realised, predicted and no-change prices with interval bounds."""
    return monitoring.daily_mean_trend(matched_predictions(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of shock probabilities by realised class."""
    return monitoring.probability_histogram(_scored(spark, data_dir))


def horizon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model error per version and horizon next to the two logged no-model forecasts."""
    return monitoring.horizon_accuracy(matched_predictions(spark, data_dir))


def deployed_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy and shock-alert quality per deployed model version, once outcomes are known;
    fails when no prediction matches an outcome."""
    matched = materialize(matched_predictions(spark, data_dir).select(
        "model_version", "actual_price", "predicted_price", "actual_shock", "shock_probability"))
    if matched.isEmpty():
        raise NoMatchError("no logged prediction matches a realised outcome")
    accuracy = metrics.regression_metrics(matched, "actual_price", "predicted_price", by=["model_version"])
    scored = matched.where(F.col("shock_probability").isNotNull() & ~F.isnan("shock_probability"))
    alerts = metrics.classification_report(scored, by=["model_version"]).withColumnRenamed("rows", "scored_predictions")
    return accuracy.join(alerts, "model_version", "left").select(
        "model_version", F.col("rows").alias("matched_predictions"), "mae", "rmse", "mape", "r2",
        F.coalesce("scored_predictions", F.lit(0)).cast("bigint").alias("scored_predictions"),
        "precision", "recall", "f1", "roc_auc", "pr_auc", "brier_score")


def top_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty logged forecasts with the highest shock probability."""
    return monitoring.top_risk(read_table(spark, data_dir, "prediction_log"))


def outcome_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome keys recorded more than once, with first and latest values."""
    return monitoring.outcome_corrections(read_table(spark, data_dir, "realised_outcomes"))


MATCHED_CTE = """lg AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1),
oc AS (SELECT * FROM realised_outcomes QUALIFY row_number() OVER (
         PARTITION BY market, commodity, target_date ORDER BY recorded_at DESC, outcome_id DESC) = 1),
m AS (SELECT lg.*, oc.actual_price, oc.actual_shock, oc.outcome_id
      FROM lg JOIN oc USING (market, commodity, target_date)
      WHERE isfinite(oc.actual_price) AND isfinite(lg.predicted_price))"""

MONITOR_PREDICTION_LOG_SQL = f"""WITH {MATCHED_CTE},
a AS (SELECT count(*) AS n, avg(abs(actual_price - predicted_price)) AS mae,
             sqrt(avg((actual_price - predicted_price) ^ 2)) AS rmse,
             avg(CASE WHEN abs(actual_price) > 1e-8 THEN abs(actual_price - predicted_price) / abs(actual_price) END) AS mape,
             sum((actual_price - predicted_price) ^ 2) AS sse, var_pop(actual_price) * count(*) AS sst FROM m)
SELECT n AS matched_predictions, mae, rmse, mape,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2 FROM a"""

SLICE_REPORT_SQL = f"""WITH {MATCHED_CTE}
SELECT market, count(*) AS rows, avg(abs(actual_price - predicted_price)) AS model_mae,
       avg(abs(actual_price - current_price)) AS baseline_mae,
       avg(abs(actual_price - predicted_price)) < avg(abs(actual_price - current_price)) AS model_beats_baseline
FROM m GROUP BY market HAVING count(*) >= 10"""

CONFORMAL_RADIUS_SQL = f"""WITH {MATCHED_CTE},
r AS (SELECT abs(actual_price - predicted_price) AS r FROM m WHERE isfinite(abs(actual_price - predicted_price))),
n AS (SELECT count(*) AS n, least(1.0, ceil((count(*) + 1) * 0.9) / count(*)) AS level FROM r),
o AS (SELECT r, row_number() OVER (ORDER BY r) AS k FROM r)
SELECT n, level, r AS radius FROM n, o WHERE k = ceil(level * (n - 1)) + 1"""

INTERVAL_COVERAGE_SQL = f"""WITH {MATCHED_CTE}
SELECT model_version, count(*) AS rows,
       avg(CASE WHEN prediction_lower_90 <= actual_price AND actual_price <= prediction_upper_90 THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(prediction_upper_90 - prediction_lower_90) AS mean_width, 0.9 AS nominal_coverage
FROM m GROUP BY model_version"""

SHOCK_RISK_METRICS_SQL = f"""WITH {MATCHED_CTE},
s AS (SELECT * FROM m WHERE shock_probability IS NOT NULL),
c AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE shock_probability >= 0.5 AND actual_shock = 1) AS tp,
             count(*) FILTER (WHERE shock_probability >= 0.5 AND actual_shock = 0) AS fp,
             count(*) FILTER (WHERE shock_probability < 0.5 AND actual_shock = 1) AS fn,
             count(*) FILTER (WHERE actual_shock = 1) AS P, count(*) FILTER (WHERE actual_shock = 0) AS N,
             avg((shock_probability - actual_shock) ^ 2) AS brier FROM s),
pairs AS (SELECT sum(CASE WHEN a.shock_probability > b.shock_probability THEN 1.0
                          WHEN a.shock_probability = b.shock_probability THEN 0.5 ELSE 0 END) AS wins
          FROM s a JOIN s b ON a.actual_shock = 1 AND b.actual_shock = 0),
lv AS (SELECT shock_probability AS p, count(*) FILTER (WHERE actual_shock = 1) AS pos FROM s GROUP BY 1),
ap AS (SELECT sum(pos * (SELECT count(*) FILTER (WHERE actual_shock = 1) FROM s WHERE shock_probability >= lv.p)
                  / (SELECT count(*) FROM s WHERE shock_probability >= lv.p)) AS num FROM lv)
SELECT rows, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       CASE WHEN P > 0 AND N > 0 THEN wins / (P * N) END AS roc_auc,
       CASE WHEN P > 0 AND N > 0 THEN num / P END AS pr_auc, brier AS brier_score, 0.5 AS decision_threshold
FROM c, pairs, ap"""

BEST_F1_THRESHOLD_SQL = f"""WITH {MATCHED_CTE},
s AS (SELECT * FROM m WHERE shock_probability IS NOT NULL),
g AS (SELECT k, 0.1 + k * 0.01 AS c FROM range(0, 81) t(k)),
f AS (SELECT k, c, count(*) FILTER (WHERE shock_probability >= c AND actual_shock = 1) AS tp,
             count(*) FILTER (WHERE shock_probability >= c AND actual_shock = 0) AS fp,
             count(*) FILTER (WHERE shock_probability < c AND actual_shock = 1) AS fn
      FROM g, s GROUP BY k, c)
SELECT c AS best_threshold, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS best_f1
FROM f ORDER BY best_f1 DESC, k LIMIT 1"""

DAILY_MEAN_TREND_SQL = f"""WITH {MATCHED_CTE}
SELECT target_date, count(*) AS rows, avg(actual_price) AS mean_actual_price,
       avg(predicted_price) AS mean_predicted_price, avg(current_price) AS mean_baseline_price,
       avg(prediction_lower_90) AS mean_lower_90, avg(prediction_upper_90) AS mean_upper_90
FROM m GROUP BY target_date"""

PROBABILITY_HISTOGRAM_SQL = f"""WITH {MATCHED_CTE},
b AS (SELECT actual_shock, CAST(least(floor(shock_probability * 30), 29) AS INTEGER) AS bin FROM m
      WHERE shock_probability BETWEEN 0 AND 1)
SELECT actual_shock, bin, bin / 30 AS bin_start, (bin + 1) / 30 AS bin_end, count(*) AS rows
FROM b GROUP BY ALL"""

TOP_RISK_ROWS_SQL = """SELECT DISTINCT prediction_id, market, commodity, target_date, shock_probability,
       predicted_price, anomaly_score
FROM prediction_log WHERE shock_probability IS NOT NULL
ORDER BY shock_probability DESC, prediction_id LIMIT 20"""

OUTCOME_CORRECTIONS_AUDIT_SQL = """WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY market, commodity, target_date ORDER BY recorded_at, outcome_id) AS fi,
            row_number() OVER (PARTITION BY market, commodity, target_date ORDER BY recorded_at DESC, outcome_id DESC) AS la,
            count(*) OVER (PARTITION BY market, commodity, target_date) AS recordings
  FROM realised_outcomes)
SELECT f.market, f.commodity, f.target_date, f.recordings,
       f.recorded_at AS first_recorded_at, l.recorded_at AS last_recorded_at,
       f.actual_price AS first_actual_price, l.actual_price AS latest_actual_price,
       l.actual_price - f.actual_price AS price_change, f.actual_shock <> l.actual_shock AS shock_changed
FROM o f JOIN o l ON f.market = l.market AND f.commodity = l.commodity AND f.target_date = l.target_date
WHERE f.fi = 1 AND l.la = 1 AND f.recordings > 1"""


def write_monitoring_report(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Write the accuracy report on matched predictions, the report per deployed model (accuracy and
    shock alerts) and the outcome-correction audit into a new run folder under ``out``; fails (before writing) when no prediction matches an outcome."""
    from marketlens.session import fresh_folder

    out = fresh_folder(out)
    paths = {"report": f"{out}/prediction_monitoring", "models": f"{out}/deployed_models",
             "corrections": f"{out}/outcome_corrections"}
    monitor_prediction_log(spark, data_dir).write.json(paths["report"])
    deployed_model_report(spark, data_dir).write.json(paths["models"])
    outcome_corrections_audit(spark, data_dir).write.parquet(paths["corrections"])
    return paths


HORIZON_ACCURACY_SQL = f"""WITH {MATCHED_CTE}
SELECT model_version, horizon_days, count(*) AS rows, avg(abs(actual_price - predicted_price)) AS model_mae,
       avg(abs(actual_price - current_price)) AS no_change_mae,
       avg(abs(actual_price - recent_median_price)) AS recent_median_mae,
       coalesce(avg(abs(actual_price - predicted_price)) < avg(abs(actual_price - current_price))
                AND avg(abs(actual_price - predicted_price)) < avg(abs(actual_price - recent_median_price)), false)
         AS model_beats_baselines
FROM m GROUP BY ALL"""

DEPLOYED_MODEL_REPORT_SQL = f"""WITH {MATCHED_CTE},
a AS (SELECT model_version, count(*) AS matched_predictions, avg(abs(actual_price - predicted_price)) AS mae,
             sqrt(avg((actual_price - predicted_price) ^ 2)) AS rmse,
             avg(CASE WHEN abs(actual_price) > 1e-8 THEN abs(actual_price - predicted_price) / abs(actual_price) END) AS mape,
             sum((actual_price - predicted_price) ^ 2) AS sse, var_pop(actual_price) * count(*) AS sst
      FROM m GROUP BY model_version),
s AS (SELECT *, shock_probability >= 0.5 AS alert FROM m WHERE shock_probability IS NOT NULL AND NOT isnan(shock_probability)),
c AS (SELECT model_version, count(*) AS n, count(*) FILTER (WHERE alert AND actual_shock = 1) AS tp,
             count(*) FILTER (WHERE alert AND actual_shock = 0) AS fp,
             count(*) FILTER (WHERE NOT alert AND actual_shock = 1) AS fn,
             avg((shock_probability - actual_shock) ^ 2) AS brier FROM s GROUP BY model_version),
l AS (SELECT model_version, shock_probability AS p, count(*) FILTER (WHERE actual_shock = 1) AS pos,
             count(*) FILTER (WHERE actual_shock = 0) AS neg FROM s GROUP BY ALL),
o AS (SELECT *, sum(pos) OVER w AS pos_above, sum(neg) OVER w AS neg_above FROM l
      WINDOW w AS (PARTITION BY model_version ORDER BY p DESC)),
r AS (SELECT model_version, sum(pos) AS ps, sum(neg) AS ns, sum(pos * (neg_above - neg / 2)) AS lost,
             sum(pos * pos_above / (pos_above + neg_above)) AS ap FROM o GROUP BY model_version)
SELECT model_version, matched_predictions, mae, rmse, mape,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2,
       coalesce(n, 0) AS scored_predictions,
       CASE WHEN n > 0 THEN coalesce(tp / nullif(tp + fp, 0), 0.0) END AS precision,
       CASE WHEN n > 0 THEN coalesce(tp / nullif(tp + fn, 0), 0.0) END AS recall,
       CASE WHEN n > 0 THEN coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) END AS f1,
       CASE WHEN ps > 0 AND ns > 0 THEN 1 - lost / (ps * ns) END AS roc_auc,
       CASE WHEN ps > 0 AND ns > 0 THEN ap / ps END AS pr_auc, brier AS brier_score
FROM a LEFT JOIN c USING (model_version) LEFT JOIN r USING (model_version)"""
