"""Supervised features, chronological splits, baseline backtests and the prepare job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import features, quality, reports, splits
from marketlens.operators.frames import materialize
from marketlens.plans.observations import flagged_observations, validate_observations
from marketlens.plans.sqltext import accepted
from marketlens.session import fresh_folder, output_dir
from marketlens.sources.prices import KEY

# The two no-model forecasts and the feature column each one predicts with.
BASELINES = {"seasonal_naive": "price_lag_7", "recent_median": "price_roll_median_7"}

PREPARED_COLUMNS = ("state", "district", "market", "commodity", "variety", "arrival_date", "modal_price",
                    "price_lag_1", "price_lag_7", "price_roll_mean_7", "price_roll_median_7",
                    "current_modal_price", "target_modal_price", "target_return", "target_price_shock")


def build_feature_table(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Leakage-safe supervised table with default parameters (h=7, t=0.15)."""
    return features.build_supervised(validate_observations(spark, data_dir, today))


def temporal_holdout(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                     test_fraction: float = 0.2) -> DataFrame:
    """Train/test role of each accepted observation by a cutoff on distinct dates."""
    keys = materialize(validate_observations(spark, data_dir, today).select(*KEY))
    return splits.temporal_holdout(keys, "arrival_date", test_fraction)


def rolling_origin_folds(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Expanding-window folds with 30-day validation periods over accepted observations."""
    return splits.rolling_origin_folds(validate_observations(spark, data_dir, today))


def _baseline_long(table: DataFrame) -> DataFrame:
    return table.select(
        "*", F.explode(F.array(*[F.struct(F.lit(name).alias("baseline"), F.col(col).alias("predicted"))
                                 for name, col in BASELINES.items()])).alias("_b")
    ).select("*", "_b.baseline", "_b.predicted").drop("_b")


def baseline_scores(table: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Seasonal-naive and recent-median scores on the chronological test period.

    The feature table is scanned once into per-(date, baseline) sufficient statistics, which are
    small (dates x 2) and materialised; the chronological cutoff and every metric -- including the
    train-period naive scale (MASE denominator) -- are computed from them.
    """
    long = _baseline_long(table.where(F.col("arrival_date").isNotNull()))
    y, p = F.col("target_modal_price"), F.col("predicted")
    ok = p.isNotNull() & y.isNotNull()
    err = F.when(ok, y - p)
    naive = F.abs(F.col("current_modal_price") - F.col("price_lag_7"))
    daily = materialize(long.groupBy("arrival_date", "baseline").agg(
        F.count(err).alias("n"), F.sum(F.abs(err)).alias("s_abs"), F.sum(err * err).alias("s_sq"),
        F.sum(F.when(ok & (F.abs(y) > 1e-8), F.abs(err) / F.abs(y))).alias("s_ape"),
        F.count(F.when(ok & (F.abs(y) > 1e-8), F.lit(1))).alias("n_ape"),
        F.sum(F.when(ok, y)).alias("s_y"), F.sum(F.when(ok, y * y)).alias("s_yy"),
        F.sum(naive).alias("s_naive"), F.count(naive).alias("n_naive")))
    cutoff = splits.holdout_cutoff(daily, "arrival_date", test_fraction)
    test = F.col("arrival_date") >= F.lit(cutoff)
    agg = daily.groupBy("baseline").agg(
        *[F.sum(F.when(test, F.col(c))).alias(c) for c in ("n", "s_abs", "s_sq", "s_ape", "n_ape", "s_y", "s_yy")],
        (F.sum(F.when(~test, F.col("s_naive"))) / F.sum(F.when(~test, F.col("n_naive")))).alias("_scale"))
    n = F.col("n")
    sse = F.col("s_sq")
    sst = F.col("s_yy") - F.col("s_y") * F.col("s_y") / n
    r2 = F.when(sst > 1e-9 * F.greatest(F.lit(1.0), sse), 1 - sse / sst).when(sse == 0, 1.0).otherwise(0.0)
    mae = F.col("s_abs") / n
    return agg.where(n > 0).select(
        "baseline", n.cast("bigint").alias("rows"), mae.alias("mae"), F.sqrt(sse / n).alias("rmse"),
        (F.col("s_ape") / F.col("n_ape")).alias("mape"), r2.alias("r2"),
        F.when(F.col("_scale") > 1e-8, mae / F.col("_scale")).alias("mase"))


def baseline_backtest(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Both no-model baselines scored on the feature table's chronological test period."""
    table = features.build_supervised(validate_observations(spark, data_dir, today))
    return baseline_scores(table)


def rolling_baseline_scores(table: DataFrame, minimum_train_days: int = 180, validation_days: int = 30,
                            step_days: int = 30) -> DataFrame:
    """MAE and RMSE of both baselines on every rolling-origin validation fold, from sums per day:
    the feature table is read once."""
    err = F.col("target_modal_price") - F.col("predicted")
    daily = materialize(_baseline_long(table.where(F.col("arrival_date").isNotNull())).groupBy("arrival_date", "baseline")
                        .agg(F.count(err).alias("n"), F.sum(F.abs(err)).alias("s_abs"), F.sum(err * err).alias("s_sq")))
    first, count = splits.fold_plan(daily, "arrival_date", minimum_train_days, validation_days, step_days)
    if count == 0:
        return table.sparkSession.createDataFrame(
            [], "fold int, baseline string, cutoff_date date, rows bigint, mae double, rmse double")
    tagged = splits.expand_folds(daily, first, count, "arrival_date", validation_days, step_days, roles=("validation",))
    kept = splits.number_folds(tagged.select("candidate").distinct())
    rows = F.sum("n")
    scores = (tagged.groupBy("candidate", "baseline", "cutoff_date")
              .agg(rows.alias("rows"), F.try_divide(F.sum("s_abs"), rows).alias("mae"),
                   F.sqrt(F.try_divide(F.sum("s_sq"), rows)).alias("rmse")).where("rows > 0"))
    return scores.join(kept, "candidate").select("fold", "baseline", "cutoff_date", "rows", "mae", "rmse")


def backtest_rolling_origin(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Baseline MAE and RMSE per rolling-origin validation fold of the feature table."""
    table = features.build_supervised(validate_observations(spark, data_dir, today))
    return rolling_baseline_scores(table)


class NotReadyError(RuntimeError):
    """The accepted observations cannot support training; the message lists the reasons."""


def run_prepare(spark: SparkSession, data_dir: str, out: str, today: dt.date | None = None) -> DataFrame:
    """The prepare job: validate, report, gate on readiness, then write the feature table.

    Writes ``accepted``, ``quarantine``, ``quality_report``, ``series_coverage`` and ``readiness``
    into a new run folder under ``out`` first; raises :class:`NotReadyError` when the gate fails,
    else writes ``features`` and returns it as read back.
    """
    out = fresh_folder(out)
    flagged_rows = flagged_observations(spark, data_dir, today).cache()
    try:
        quality.accept(flagged_rows).write.parquet(f"{out}/accepted")
        quality.quarantine(flagged_rows).write.parquet(f"{out}/quarantine")
        acc = spark.read.parquet(f"{out}/accepted")
        quality.quality_report(flagged_rows, acc).write.parquet(f"{out}/quality_report")
    finally:
        flagged_rows.unpersist()
    coverage = reports.series_coverage(acc)
    coverage.write.parquet(f"{out}/series_coverage")
    coverage = spark.read.parquet(f"{out}/series_coverage")
    reports.readiness(acc, coverage).write.parquet(f"{out}/readiness")
    gate = spark.read.parquet(f"{out}/readiness").collect()[0]
    if not gate["ready"]:
        raise NotReadyError("not ready to train: " + "; ".join(gate["reasons"]))
    features.build_supervised(acc).write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def prepare_training_data(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Run the prepare job into the warehouse and return the written feature table."""
    out = output_dir(spark, "prepare")
    return run_prepare(spark, data_dir, out, today).select(*PREPARED_COLUMNS)


_ACC = accepted()

FEATURES_CTE = f"""{_ACC},
s AS (
  SELECT *, row_number() OVER w AS rn,
    lag(modal_price, 1) OVER w AS price_lag_1, lag(modal_price, 7) OVER w AS price_lag_7,
    lag(modal_price, 14) OVER w AS price_lag_14, lag(modal_price, 28) OVER w AS price_lag_28,
    CASE WHEN count(modal_price) OVER w7 >= 3 THEN avg(modal_price) OVER w7 END AS price_roll_mean_7,
    CASE WHEN count(modal_price) OVER w7 >= 3 THEN stddev_samp(modal_price) OVER w7 END AS price_roll_std_7,
    CASE WHEN count(modal_price) OVER w7 >= 3 THEN quantile_cont(modal_price, 0.5) OVER w7 END AS price_roll_median_7,
    CASE WHEN count(modal_price) OVER w14 >= 7 THEN avg(modal_price) OVER w14 END AS price_roll_mean_14,
    CASE WHEN count(modal_price) OVER w14 >= 7 THEN stddev_samp(modal_price) OVER w14 END AS price_roll_std_14,
    CASE WHEN count(modal_price) OVER w14 >= 7 THEN quantile_cont(modal_price, 0.5) OVER w14 END AS price_roll_median_14,
    CASE WHEN count(modal_price) OVER w28 >= 14 THEN avg(modal_price) OVER w28 END AS price_roll_mean_28,
    CASE WHEN count(modal_price) OVER w28 >= 14 THEN stddev_samp(modal_price) OVER w28 END AS price_roll_std_28,
    CASE WHEN count(modal_price) OVER w28 >= 14 THEN quantile_cont(modal_price, 0.5) OVER w28 END AS price_roll_median_28,
    lag(arrival_quantity, 1) OVER w AS arrival_lag_1,
    CASE WHEN count(arrival_quantity) OVER w7 >= 3 THEN avg(arrival_quantity) OVER w7 END AS arrival_roll_mean_7
  FROM accepted
  WINDOW w AS (PARTITION BY state, district, market, commodity, variety ORDER BY arrival_date),
         w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
         w28 AS (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
ft AS (
  SELECT s.state, s.district, s.market, s.commodity, s.variety, s.grade, s.arrival_date,
    s.min_price, s.max_price, s.modal_price, s.arrival_quantity,
    year(s.arrival_date) AS year, month(s.arrival_date) AS month, day(s.arrival_date) AS day_of_month,
    isodow(s.arrival_date) - 1 AS day_of_week, weekofyear(s.arrival_date) AS week_of_year,
    quarter(s.arrival_date) AS quarter, CAST(isodow(s.arrival_date) >= 6 AS INTEGER) AS is_weekend,
    sin(2 * pi() * dayofyear(s.arrival_date) / 365.25) AS day_of_year_sin,
    cos(2 * pi() * dayofyear(s.arrival_date) / 365.25) AS day_of_year_cos,
    price_lag_1, price_lag_7, price_lag_14, price_lag_28,
    price_roll_mean_7, price_roll_std_7, price_roll_median_7,
    price_roll_mean_14, price_roll_std_14, price_roll_median_14,
    price_roll_mean_28, price_roll_std_28, price_roll_median_28,
    arrival_lag_1, arrival_roll_mean_7,
    s.modal_price AS current_modal_price, s.max_price - s.min_price AS price_spread,
    (s.modal_price - s.min_price) / nullif(s.max_price - s.min_price, 0) AS modal_position,
    f.modal_price AS target_modal_price,
    f.modal_price / s.modal_price - 1 AS target_return,
    CAST(coalesce(f.modal_price / s.modal_price - 1 >= 0.15, false) AS INTEGER) AS target_price_shock
  FROM s LEFT JOIN accepted f
    ON f.state = s.state AND f.district = s.district AND f.market = s.market
   AND f.commodity = s.commodity AND f.variety = s.variety AND f.arrival_date = s.arrival_date + 7
  WHERE f.modal_price IS NOT NULL AND price_lag_1 IS NOT NULL AND price_lag_7 IS NOT NULL
)"""

BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM ft"

PREPARE_TRAINING_DATA_SQL = f"""WITH {FEATURES_CTE}
SELECT {', '.join(PREPARED_COLUMNS)} FROM ft"""

TEMPORAL_HOLDOUT_SQL = f"""WITH {_ACC},
d AS (SELECT DISTINCT arrival_date FROM accepted),
n AS (SELECT count(*) AS n FROM d),
c AS (SELECT arrival_date AS cutoff_date FROM (
        SELECT arrival_date, row_number() OVER (ORDER BY arrival_date) - 1 AS pos FROM d), n
      WHERE pos = least(n - 1, greatest(1, floor(n * 0.8))))
SELECT state, district, market, commodity, variety, arrival_date,
       CASE WHEN arrival_date < cutoff_date THEN 'train' ELSE 'test' END AS role, cutoff_date
FROM accepted, c"""

_FOLDS_BODY = """
b AS (SELECT min(arrival_date) + 180 AS c0, max(arrival_date) AS hi FROM rows_in),
cand AS (SELECT j, c0 + CAST(30 * j AS INTEGER) AS cutoff_date FROM b, range(0, 2000) t(j)
         WHERE c0 + CAST(30 * j AS INTEGER) + 30 <= hi),
tr AS (SELECT j, cutoff_date, 'train' AS role, count(r.arrival_date) AS rows,
              min(r.arrival_date) AS first_date, max(r.arrival_date) AS last_date
       FROM cand JOIN rows_in r ON r.arrival_date < cand.cutoff_date GROUP BY ALL),
va AS (SELECT j, cutoff_date, 'validation' AS role, count(r.arrival_date) AS rows,
              min(r.arrival_date) AS first_date, max(r.arrival_date) AS last_date
       FROM cand JOIN rows_in r ON r.arrival_date >= cand.cutoff_date AND r.arrival_date < cand.cutoff_date + 30
       GROUP BY ALL),
kept AS (SELECT j, row_number() OVER (ORDER BY j) - 1 AS fold FROM va WHERE j IN (SELECT j FROM tr))"""

ROLLING_ORIGIN_FOLDS_SQL = f"""WITH {_ACC}, rows_in AS (SELECT arrival_date FROM accepted), {_FOLDS_BODY}
SELECT CAST(fold AS INTEGER) AS fold, role, cutoff_date, rows, first_date, last_date
FROM (SELECT * FROM tr UNION ALL SELECT * FROM va) x JOIN kept USING (j)"""

BASELINE_BACKTEST_SQL = f"""WITH {FEATURES_CTE},
d AS (SELECT DISTINCT arrival_date FROM ft),
n AS (SELECT count(*) AS n FROM d),
c AS (SELECT arrival_date AS cutoff FROM (
        SELECT arrival_date, row_number() OVER (ORDER BY arrival_date) - 1 AS pos FROM d), n
      WHERE pos = least(n - 1, greatest(1, floor(n * 0.8)))),
sc AS (SELECT avg(abs(current_modal_price - price_lag_7)) AS scale FROM ft, c WHERE arrival_date < cutoff),
l AS (SELECT 'seasonal_naive' AS baseline, target_modal_price AS y, price_lag_7 AS p FROM ft, c
        WHERE arrival_date >= cutoff AND price_lag_7 IS NOT NULL
      UNION ALL
      SELECT 'recent_median', target_modal_price, price_roll_median_7 FROM ft, c
        WHERE arrival_date >= cutoff AND price_roll_median_7 IS NOT NULL),
m AS (SELECT baseline, count(*) AS rows, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
             avg(CASE WHEN abs(y) > 1e-8 THEN abs(y - p) / abs(y) END) AS mape,
             sum((y - p) * (y - p)) AS sse, sum(y * y) - sum(y) * sum(y) / count(*) AS sst
      FROM l GROUP BY baseline)
SELECT baseline, rows, mae, rmse, mape,
       CASE WHEN sst > 1e-9 * greatest(1, sse) THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2,
       CASE WHEN scale > 1e-8 THEN mae / scale END AS mase
FROM m, sc"""

BACKTEST_ROLLING_ORIGIN_SQL = f"""WITH {FEATURES_CTE}, rows_in AS (SELECT arrival_date FROM ft), {_FOLDS_BODY},
l AS (SELECT 'seasonal_naive' AS baseline, arrival_date, target_modal_price AS y, price_lag_7 AS p FROM ft
      UNION ALL SELECT 'recent_median', arrival_date, target_modal_price, price_roll_median_7 FROM ft)
SELECT CAST(kept.fold AS INTEGER) AS fold, baseline, cand.cutoff_date, count(*) AS rows,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse
FROM cand JOIN kept USING (j)
JOIN l ON l.arrival_date >= cand.cutoff_date AND l.arrival_date < cand.cutoff_date + 30
WHERE p IS NOT NULL
GROUP BY ALL"""
