"""Written tables and reports hold what their queries return."""

from __future__ import annotations

import json
import os

import pytest

from marketlens.plans import ingestion, monitoring, observations
from tests.conftest import data_root


def plain(df) -> list[str]:
    return sorted(json.dumps(row.asDict(recursive=True), sort_keys=True, default=str) for row in df.collect())


@pytest.mark.parametrize("write, queries", [
    (observations.write_validation, {"accepted": observations.validate_observations, "quarantine": observations.quarantine_rows,
                                     "quality_report": observations.quality_report}),
    (monitoring.write_monitoring_report, {"report": monitoring.monitor_prediction_log, "models": monitoring.deployed_model_report,
                                          "corrections": monitoring.outcome_corrections_audit}),
    (ingestion.write_feed_records, {"records": ingestion.ingest_feed_pages, "audit": ingestion.feed_page_audit}),
    (ingestion.write_daily_weather, {"weather": ingestion.ingest_weather_payloads, "audit": ingestion.weather_payload_audit}),
    (ingestion.write_snapshot_manifest, {"": ingestion.snapshot_manifest}),
    (observations.write_canonical_table, {"": observations.ingest_price_batches}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_files_equal_the_query(spark, tmp_path, write, queries):
    data_dir = os.path.join(data_root(), "sf0.001")
    paths = write(spark, data_dir, str(tmp_path))
    again = write(spark, data_dir, str(tmp_path))
    assert paths != again  # a second run leaves the first one's files alone
    paths = {"": paths} if isinstance(paths, str) else paths
    for name, query in queries.items():
        expected = query(spark, data_dir)
        is_json = any(file.endswith(".json") for file in os.listdir(paths[name]))
        written = spark.read.schema(expected.schema).format("json" if is_json else "parquet").load(paths[name])
        assert plain(written) == plain(expected) != []
