"""Model jobs over the supervised feature table: fit, backtest, save a bundle and score."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.models import suite
from marketlens.operators import features, metrics, splits
from marketlens.operators.frames import materialize
from marketlens.plans.observations import quarantine_rows, validate_observations
from marketlens.session import fresh_folder, output_dir
from marketlens.sources.prices import KEY, SERIES
from marketlens.streaming.common import path_missing

MIN_HISTORY_DATES = 29


def _table(spark: SparkSession, data_dir: str, today: dt.date) -> DataFrame:
    return features.build_supervised(validate_observations(spark, data_dir, today))


def bundle_dir(spark: SparkSession, data_dir: str) -> str:
    """Default bundle location for models trained on one data folder."""
    tag = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    return output_dir(spark, "bundles", tag)


def forecast_model(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Boosted-tree seven-day-ahead forecast of the test period."""
    return suite.forecast_model(_table(spark, data_dir, today))


def shock_risk_model(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Class-balanced logistic probability of a 15 % price rise within seven days."""
    return suite.shock_risk_model(_table(spark, data_dir, today))


def anomaly_model(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Isolation-forest anomaly score of each test-period row."""
    return suite.anomaly_model(_table(spark, data_dir, today))


def train_model_suite(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                      bundle: str | None = None) -> DataFrame:
    """Train, calibrate and save the model bundle; write the test-period backtest and all test
    metrics beside it; return the backtest as written."""
    return spark.read.parquet(f"{_train(spark, data_dir, today, bundle or bundle_dir(spark, data_dir))}/backtest")


def _train(spark: SparkSession, data_dir: str, today: dt.date | None, base: str) -> str:
    """Train a bundle into a new run folder under ``base``, with its backtest and metrics."""
    path = fresh_folder(base)
    suite.train_suite(_table(spark, data_dir, today), path).write.parquet(f"{path}/backtest")
    contract = suite.Bundle.load(spark, path).contract
    suite.training_report(spark.read.parquet(f"{path}/backtest"), contract).write.parquet(f"{path}/metrics")
    return path


def training_metrics_report(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                            bundle: str | None = None) -> DataFrame:
    """Test-period metrics of the newest bundle (trained first if none is saved): forecast, both
    baselines, shock alerts, interval coverage, and whether the forecast beats seasonal naive."""
    base = bundle or bundle_dir(spark, data_dir)
    return spark.read.parquet(f"{latest_bundle(spark, base) or _train(spark, data_dir, today, base)}/metrics")


def latest_bundle(spark: SparkSession, base: str) -> str | None:
    """The newest complete bundle run under ``base`` (runs are named by time), if any."""
    try:
        files = (spark.read.text(f"{base}/run-*/contract").select(F.input_file_name().alias("f"))
                 .distinct().collect())
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return None
    runs = sorted({r["f"].rsplit("/contract/", 1)[0] for r in files})
    return runs[-1] if runs else None


def _bundle(spark: SparkSession, data_dir: str, today: dt.date, bundle: str | None) -> suite.Bundle:
    """Load the newest bundle under the given (or default) folder, training one if none exists."""
    base = bundle or bundle_dir(spark, data_dir)
    return suite.Bundle.load(spark, latest_bundle(spark, base) or _train(spark, data_dir, today, base))


def score_feature_rows(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                       bundle: str | None = None) -> DataFrame:
    """Score every feature row with the saved bundle (trained first if none is saved)."""
    model = _bundle(spark, data_dir, today, bundle)
    scored = model.score(_table(spark, data_dir, today))
    return scored.select(*KEY, "predicted_price", "prediction_lower_90", "prediction_upper_90",
                         "shock_probability", "predicted_shock", "anomaly_score")


class NoEligibleSeriesError(ValueError):
    """No series has enough history to forecast."""


def latest_scoreable_rows(accepted: DataFrame, min_dates: int = MIN_HISTORY_DATES) -> DataFrame:
    """Feature rows (incomplete kept) of the latest observation of each series with at least
    ``min_dates`` distinct dates. The history count and the latest-row test use the same series
    window as the features, so no extra shuffle is added."""
    table = features.build_supervised(accepted, drop_incomplete=False)
    w = Window.partitionBy(*SERIES).orderBy(F.unix_date("arrival_date"))
    table = table.select("*", F.count(F.lit(1)).over(Window.partitionBy(*SERIES)).alias("_dates"),
                         F.lead("arrival_date").over(w).isNull().alias("_last"))
    return table.where((F.col("_dates") >= min_dates) & F.col("_last")).drop("_dates", "_last")


def predict_from_history(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                         bundle: str | None = None) -> DataFrame:
    """Forecast the latest observation of every series with enough history, as one batch."""
    model = _bundle(spark, data_dir, today, bundle)
    rows = latest_scoreable_rows(validate_observations(spark, data_dir, today))
    if rows.isEmpty():
        raise NoEligibleSeriesError(f"no series has {MIN_HISTORY_DATES} distinct dates")
    scored = model.score(rows)
    return scored.select(*SERIES, "arrival_date", "current_modal_price", "predicted_price",
                         "prediction_lower_90", "prediction_upper_90", "shock_probability", "predicted_shock",
                         "anomaly_score")


def quarantined_input_rows(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> int:
    """Number of landed lines that a prediction batch leaves out for breaking a quality rule."""
    return quarantine_rows(spark, data_dir, today).count()


def market_segmentation(spark: SparkSession, data_dir: str, k: int = 3, today: dt.date | None = None) -> DataFrame:
    """Markets grouped into k segments by price level, volatility and arrivals."""
    from marketlens.models.segmentation import segment_markets
    from marketlens.operators.reports import market_profiles

    return segment_markets(market_profiles(validate_observations(spark, data_dir, today)), k)


def _bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.ingestion import ingest_bulletins

    return ingest_bulletins(spark, data_dir)


def text_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply-risk probability for every bulletin from a classifier trained on labelled ones."""
    from marketlens.models.text import fit_text_model

    docs = _bulletins(spark, data_dir)
    return fit_text_model(docs).score(docs, keep=("risk_label",))


def bulletin_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the bulletin risk model on later bulletins than it learned from: vocabulary, term
    weights and classifier are fitted on labelled bulletins before a chronological cutoff."""
    from marketlens.models.text import fit_text_model

    labelled = materialize(_bulletins(spark, data_dir).where("risk_label is not null"))
    cutoff = splits.holdout_cutoff(labelled, "published_date")
    train, test = (labelled.where(side) for side in (F.col("published_date") < F.lit(cutoff), F.col("published_date") >= F.lit(cutoff)))
    scored = materialize(fit_text_model(train).score(test, keep=("risk_label",)))
    report = metrics.classification_report(scored, "risk_label", "risk_probability")
    return report.select(F.lit(cutoff).alias("cutoff_date"), F.lit(train.count()).cast("bigint").alias("train_rows"),
                         F.col("rows").alias("test_rows"), "precision", "recall", "f1", "roc_auc", "pr_auc", "brier_score")


def explanatory_terms(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Terms that most raise and most lower the bulletin risk score."""
    from marketlens.models.text import explanatory_terms as terms, fit_text_model

    return terms(fit_text_model(_bulletins(spark, data_dir)), count)


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """33 numeric features per produce photo; undecodable photos flagged and left null."""
    from marketlens.models.imagery import image_features as extract
    from marketlens.sources.tables import read_table

    return extract(read_table(spark, data_dir, "grade_images"))


def image_grade_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage probability for every decodable photo from a balanced random forest."""
    from marketlens.models.imagery import fit_damage_classifier, score_damage

    feats = materialize(image_features(spark, data_dir))
    return score_damage(fit_damage_classifier(feats), feats)


def undecodable_photos(spark: SparkSession, data_dir: str) -> int:
    """Number of photos that fail to decode."""
    return image_features(spark, data_dir).where(~F.col("decoded")).count()


# Heavy rain: at least this many millimetres on the observation day.
HEAVY_RAIN_MM = 20.0
CAUSAL_COVARIATES = ("price_lag_1", "price_lag_7", "price_roll_mean_7", "price_roll_std_7", "month")


def aipw_effect(spark: SparkSession, data_dir: str, folds: int = 5, today: dt.date | None = None) -> DataFrame:
    """Average effect of heavy rain on the next week's price return (cross-fitted AIPW)."""
    from marketlens.models.causal import aipw
    from marketlens.operators.enrich import with_market_weather
    from marketlens.plans.ingestion import ingest_weather_payloads
    from marketlens.sources.tables import read_table

    table = features.build_supervised(validate_observations(spark, data_dir, today))
    frame = with_market_weather(table, read_table(spark, data_dir, "market_sites"),
                                ingest_weather_payloads(spark, data_dir))
    frame = frame.select(*KEY, *CAUSAL_COVARIATES, F.col("target_return").alias("outcome"),
                         (F.col("rainfall_mm") >= HEAVY_RAIN_MM).cast("int").alias("treatment"))
    return aipw(frame, "treatment", "outcome", list(CAUSAL_COVARIATES), list(KEY), folds)
