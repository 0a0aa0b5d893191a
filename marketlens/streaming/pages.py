"""Incremental ingestion of API pages as they land, resumable from a checkpoint.

The file sink is append-only and exactly once (its commit log is part of the checkpoint); each
usable fetch's records are written with the fetch's identity, and the current result keeps, per
page, only the latest usable fetch, so a page fetched twice -- in one batch or across batches or
restarts -- yields its records once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import feed_pages
from marketlens.streaming.common import file_stream, run_to_end

PAGE_SCHEMA = ("page_id bigint, resource_id string, request_offset bigint, request_limit int, "
               "fetched_at timestamp, http_status int, body string")


def fetch_records(pages: DataFrame) -> DataFrame:
    """Records of every usable fetch, tagged with the fetch (page_id, fetched_at)."""
    parsed = feed_pages.parse_pages(pages).where("usable")
    return feed_pages.canonical_records(parsed.select(*feed_pages.PAGE_KEY, "page_id", "fetched_at", "records"),
                                        extra=("page_id", "fetched_at"), keep_empty=True)


def run_page_ingest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                    max_files_per_trigger: int = 1) -> None:
    """Process every landed page file not yet processed, in batches of at most
    ``max_files_per_trigger`` files, appending fetch records to ``sink_dir``."""
    stream = file_stream(spark, landing_dir, PAGE_SCHEMA, max_files_per_trigger)
    writer = (fetch_records(stream).writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run_to_end(writer)


def current_records(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Canonical records of the latest usable fetch of each page seen so far."""
    fetched = spark.read.parquet(sink_dir)
    latest = (fetched.groupBy(*feed_pages.PAGE_KEY)
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("_w")))
    chosen = fetched.join(latest, list(feed_pages.PAGE_KEY)).where(
        (F.col("fetched_at") == F.col("_w.fetched_at")) & (F.col("page_id") == F.col("_w.page_id")))
    return chosen.where(F.col("record_index").isNotNull()).select(*feed_pages.RECORD_COLUMNS)
