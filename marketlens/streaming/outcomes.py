"""Streaming join of logged forecasts with realised outcomes, tolerant of any lateness.

Both feeds are read as one stream (a union tagged by side). Each micro-batch lays its rows over two
tables: every prediction once, and the latest recording of every outcome. The current result joins
the two when it is read. No watermark is used, because a late row must still match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.monitoring import latest_outcomes, unique_predictions
from marketlens.streaming.common import file_stream, run_to_end
from marketlens.streaming.keyed import KeyedTable

LOG_SCHEMA = ("prediction_id bigint, model_version string, issued_at timestamp, logged_at timestamp, "
              "state string, market string, commodity string, origin_date date, target_date date, "
              "horizon_days int, current_price double, predicted_price double, prediction_lower_90 double, "
              "prediction_upper_90 double, recent_median_price double, shock_probability double, "
              "anomaly_score double")
OUTCOME_SCHEMA = ("outcome_id bigint, market string, commodity string, target_date date, actual_price double, "
                  "actual_shock int, recorded_at timestamp")
KEY = ("market", "commodity", "target_date")
PRED_COLS = ("prediction_id", "market", "commodity", "target_date", "predicted_price", "shock_probability")
OUT_COLS = ("outcome_id", "market", "commodity", "target_date", "actual_price", "actual_shock", "recorded_at")
PREDICTION_ROWS = ("prediction_id bigint, market string, commodity string, target_date date, "
                   "predicted_price double, shock_probability double")
OUTCOME_ROWS = ("market string, commodity string, target_date date, outcome_id bigint, actual_price double, "
                "actual_shock int, recorded_at timestamp")


def stored_predictions(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/predictions", PREDICTION_ROWS, ("prediction_id",))


def stored_outcomes(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/outcomes", OUTCOME_ROWS, KEY)


def _tagged(spark: SparkSession, log_dir: str, outcome_dir: str, max_files: int) -> DataFrame:
    preds = file_stream(spark, log_dir, LOG_SCHEMA, max_files).select(
        F.lit("prediction").alias("side"), *[F.col(c) for c in PRED_COLS],
        *[F.lit(None).cast(t).alias(c) for c, t in (("outcome_id", "bigint"), ("actual_price", "double"),
                                                    ("actual_shock", "int"), ("recorded_at", "timestamp"))])
    outs = file_stream(spark, outcome_dir, OUTCOME_SCHEMA, max_files).select(
        F.lit("outcome").alias("side"), F.lit(None).cast("bigint").alias("prediction_id"), "market", "commodity",
        "target_date", F.lit(None).cast("double").alias("predicted_price"),
        F.lit(None).cast("double").alias("shock_probability"), "outcome_id", "actual_price", "actual_shock",
        "recorded_at")
    return preds.unionByName(outs)


def run_outcome_join(spark: SparkSession, log_dir: str, outcome_dir: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int = 1) -> None:
    stream = _tagged(spark, log_dir, outcome_dir, max_files_per_trigger)
    predictions, outcomes = stored_predictions(spark, out_dir), stored_outcomes(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        logged = unique_predictions(batch.where("side = 'prediction'").select(*PRED_COLS))
        recorded = latest_outcomes(batch.where("side = 'outcome'").select(*OUT_COLS))
        predictions.commit(predictions.write(predictions.newer(logged, ("prediction_id",))))
        outcomes.commit(outcomes.write(outcomes.newer(recorded, ("recorded_at", "outcome_id"))))
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    run_to_end(writer)


def matched_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per matched prediction with its latest outcome (ties: larger outcome_id)."""
    predictions, outcomes = stored_predictions(spark, out_dir).rows(), stored_outcomes(spark, out_dir).rows()
    return predictions.join(outcomes, list(KEY)).select(*PRED_COLS, "actual_price", "actual_shock")
