"""Drift reports: recent against earlier price distributions and model outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import drift, monitoring, splits
from marketlens.operators.frames import materialize
from marketlens.plans.monitoring import MATCHED_CTE
from marketlens.plans.observations import validate_observations
from marketlens.plans.sqltext import accepted
from marketlens.sources.tables import read_table

PRICE_FEATURES = ("modal_price", "min_price", "max_price", "arrival_quantity")
PREDICTION_FEATURES = ("predicted_price", "shock_probability", "anomaly_score")


def _split_report(df: DataFrame, day, columns, q: float = 0.8) -> DataFrame:
    """Drift of ``columns`` between rows before and after the q-quantile of ``day``.

    Two passes over the source: a day histogram (bounded by the observation span) fixes the
    split point, then one grouped pass reduces every column to per-value counts by side, which
    is materialised once and feeds the whole report.
    """
    dated = df.where(day.isNotNull()).select(day.alias("_day"), *columns)
    split = drift.split_point(dated, "_day", q)
    if split is None:
        return df.sparkSession.createDataFrame(
            [], "feature string, reference_mean double, current_mean double, psi double, "
                "ks_statistic double, ks_p_value double, status string")
    side = F.when(F.col("_day") < F.lit(split), "reference").otherwise("current")
    return drift.drift_report(drift.stack_features(dated, columns, side))


def feature_drift_report(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Price distributions after the 0.8 date quantile against those before it."""
    acc = validate_observations(spark, data_dir, today)
    return _split_report(acc, F.unix_date("arrival_date"), PRICE_FEATURES)


def prediction_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent logged model outputs against earlier ones, split at the 0.8 quantile of issue day."""
    log = monitoring.unique_predictions(read_table(spark, data_dir, "prediction_log"))
    return _split_report(log, F.floor(F.unix_seconds("issued_at") / 86400), PREDICTION_FEATURES)


def retraining_review(spark: SparkSession, data_dir: str, today: dt.date | None = None, test_fraction: float = 0.2) -> DataFrame:
    """Per commodity, what speaks for training anew: prices that drift month after month from those
    trained on, forecast errors then and now, and commodities that training never saw.

    Training rows lie before the chronological cutoff. Drift figures are null for commodities
    without training rows or without later ones, errors without matched forecasts.
    """
    prices = materialize(validate_observations(spark, data_dir, today).select("commodity", "arrival_date", "modal_price"))
    cutoff = F.lit(splits.holdout_cutoff(prices, test_fraction=test_fraction))
    month = F.when(F.col("arrival_date") >= cutoff, F.year("arrival_date") * 12 + F.month("arrival_date"))
    rows = prices.groupBy("commodity").agg(F.count_if(F.col("arrival_date") < cutoff).alias("training_rows"))
    drifted = drift.alert_runs(drift.psi_by_period(prices.withColumn("month", month), "commodity", "month", "modal_price"), "commodity", "month")
    matched = monitoring.match_predictions(read_table(spark, data_dir, "prediction_log"), read_table(spark, data_dir, "realised_outcomes"))
    error, early = F.abs(F.col("actual_price") - F.col("predicted_price")), F.col("target_date") < cutoff
    errors = matched.groupBy("commodity").agg(F.avg(F.when(early, error)).alias("earlier_mae"), F.avg(F.when(~early, error)).alias("recent_mae"))
    change = 100 * (F.col("recent_mae") / F.nullif("earlier_mae", F.lit(0.0)) - 1)
    return (rows.join(drifted, "commodity", "left").join(errors, "commodity", "left")
            .select("commodity", "training_rows", (F.col("training_rows") == 0).alias("new_commodity"), "latest_psi", "alert_months",
                    "longest_alert_run", "earlier_mae", "recent_mae", change.alias("mae_change_percent")))


def _drift_sql(source_cte: str, day_expr: str, columns) -> str:
    stacked = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS feature, {day_expr} AS day, {c} AS value FROM src WHERE isfinite({c})" for c in columns)
    return f"""WITH {source_cte},
q AS (SELECT quantile_cont({day_expr}, 0.8) AS q FROM src),
l AS (SELECT feature, CASE WHEN day < q THEN 'reference' ELSE 'current' END AS side, value
      FROM ({stacked}) x, q),
sides AS (SELECT feature, avg(value) FILTER (WHERE side = 'reference') AS reference_mean,
                 avg(value) FILTER (WHERE side = 'current') AS current_mean,
                 count(*) FILTER (WHERE side = 'reference') AS n_ref, count(*) FILTER (WHERE side = 'current') AS n_cur
          FROM l GROUP BY feature HAVING n_ref > 0 AND n_cur > 0),
e AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]))) AS edges
      FROM l WHERE side = 'reference' GROUP BY feature),
b AS (SELECT l.feature, len(list_filter(edges, lambda x: x <= value)) AS bin,
             count(*) FILTER (WHERE side = 'reference') AS ref, count(*) FILTER (WHERE side = 'current') AS cur
      FROM l JOIN e USING (feature) GROUP BY ALL),
ab AS (SELECT feature, unnest(range(0, len(edges) + 1)) AS bin FROM e),
psi AS (SELECT feature, sum((q - p) * ln(q / p)) AS psi FROM (
          SELECT ab.feature, greatest(coalesce(ref, 0) / n_ref, 1e-6) AS p, greatest(coalesce(cur, 0) / n_cur, 1e-6) AS q
          FROM ab LEFT JOIN b USING (feature, bin) JOIN sides USING (feature)) GROUP BY feature),
v AS (SELECT feature, value, count(*) FILTER (WHERE side = 'reference') AS ref,
             count(*) FILTER (WHERE side = 'current') AS cur FROM l GROUP BY ALL),
ks AS (SELECT feature, max(abs(cr / n_ref - cc / n_cur)) AS ks_statistic FROM (
         SELECT feature, sum(ref) OVER w AS cr, sum(cur) OVER w AS cc FROM v
         WINDOW w AS (PARTITION BY feature ORDER BY value)) JOIN sides USING (feature) GROUP BY feature)
SELECT feature, reference_mean, current_mean, psi, ks_statistic,
       CASE WHEN lam < 0.2 THEN 1.0 ELSE least(1.0, greatest(0.0, 2 * (
         SELECT sum((-1.0) ^ (k - 1) * exp(-2.0 * k * k * lam * lam)) FROM range(1, 101) t(k)))) END AS ks_p_value,
       CASE WHEN psi >= 0.25 THEN 'alert' WHEN psi >= 0.10 THEN 'warning' ELSE 'stable' END AS status
FROM (SELECT *, (sqrt(n_ref * n_cur / (n_ref + n_cur)) + 0.12 + 0.11 / sqrt(n_ref * n_cur / (n_ref + n_cur)))
              * ks_statistic AS lam
      FROM sides JOIN psi USING (feature) JOIN ks USING (feature))"""


FEATURE_DRIFT_REPORT_SQL = _drift_sql(f"{accepted()}, src AS (SELECT * FROM accepted)",
                                      "(arrival_date - DATE '1970-01-01')", PRICE_FEATURES)

PREDICTION_DRIFT_REPORT_SQL = _drift_sql(
    "src AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1)",
    "(CAST(issued_at AT TIME ZONE 'UTC' AS DATE) - DATE '1970-01-01')", PREDICTION_FEATURES)

RETRAINING_REVIEW_SQL = f"""WITH {accepted()}, {MATCHED_CTE},
dates AS (SELECT list_sort(list(DISTINCT arrival_date)) AS d FROM accepted),
cut AS (SELECT d[1 + least(len(d) - 1, greatest(1, CAST(floor(len(d) * (1 - 0.2)) AS BIGINT)))] AS cutoff FROM dates),
p AS (SELECT commodity, modal_price AS value, arrival_date < cutoff AS training,
             CASE WHEN arrival_date >= cutoff THEN year(arrival_date) * 12 + month(arrival_date) END AS month
      FROM accepted, cut),
e AS (SELECT commodity, count(*) AS n_ref, list_distinct(quantile_cont(value, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9])) AS edges
      FROM p WHERE training GROUP BY commodity),
b AS (SELECT commodity, month, len(list_filter(edges, lambda x: x <= value)) AS bin, count(*) AS n
      FROM p JOIN e USING (commodity) GROUP BY ALL),
mo AS (SELECT commodity, month, sum(n) AS n_cur FROM b WHERE month IS NOT NULL GROUP BY ALL),
ab AS (SELECT commodity, n_ref, unnest(range(0, len(edges) + 1)) AS bin FROM e),
s AS (SELECT mo.commodity, mo.month, greatest(coalesce(r.n, 0) / n_ref, 1e-6) AS p, greatest(coalesce(c.n, 0) / n_cur, 1e-6) AS q
      FROM mo JOIN ab USING (commodity)
      LEFT JOIN (SELECT * FROM b WHERE month IS NULL) r ON r.commodity = mo.commodity AND r.bin = ab.bin
      LEFT JOIN b c ON c.commodity = mo.commodity AND c.month = mo.month AND c.bin = ab.bin),
psi AS (SELECT commodity, month, sum((q - p) * ln(q / p)) AS psi FROM s GROUP BY ALL),
runs AS (SELECT commodity, count(*) AS n FROM (
           SELECT commodity, month - row_number() OVER (PARTITION BY commodity ORDER BY month) AS run FROM psi WHERE psi >= 0.25)
         GROUP BY commodity, run),
dr AS (SELECT commodity, arg_max(psi, month) AS latest_psi, CAST(count(*) FILTER (WHERE psi >= 0.25) AS INTEGER) AS alert_months,
              CAST(coalesce((SELECT max(n) FROM runs WHERE runs.commodity = psi.commodity), 0) AS INTEGER) AS longest_alert_run
       FROM psi GROUP BY commodity),
er AS (SELECT commodity, avg(abs(actual_price - predicted_price)) FILTER (WHERE target_date < cutoff) AS earlier_mae,
              avg(abs(actual_price - predicted_price)) FILTER (WHERE target_date >= cutoff) AS recent_mae
       FROM m, cut GROUP BY commodity)
SELECT commodity, count(*) FILTER (WHERE training) AS training_rows, count(*) FILTER (WHERE training) = 0 AS new_commodity,
       any_value(latest_psi) AS latest_psi, any_value(alert_months) AS alert_months, any_value(longest_alert_run) AS longest_alert_run,
       any_value(earlier_mae) AS earlier_mae, any_value(recent_mae) AS recent_mae,
       100 * (any_value(recent_mae) / nullif(any_value(earlier_mae), 0) - 1) AS mae_change_percent
FROM p LEFT JOIN dr USING (commodity) LEFT JOIN er USING (commodity) GROUP BY commodity"""
