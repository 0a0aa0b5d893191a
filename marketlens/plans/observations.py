"""Ingest, validate and audit landed price lines.

Every downstream report reads ``accepted_observations``: canonical rows that pass the quality
rules, reduced to the latest report of each (series, day) key. ``today`` is the reference of the
future-date rule, by default the day of the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality
from marketlens.plans.sqltext import CANONICAL, accepted, flagged
from marketlens.session import fresh_folder
from marketlens.sources.prices import canonical_observations, canonicalise_prices, read_price_records


def ingest_price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical rows of every landed price line, repeats included, nothing dropped."""
    return canonical_observations(spark, data_dir)


def extract_price_lines(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """Canonical rows of the landed lines that hold the given values, by column of the landed table,
    exactly as landed (by default the commodity ``Onion``); ``{}`` takes every line."""
    return canonicalise_prices(read_price_records(spark, data_dir, {"commodity": "Onion"} if filters is None else filters))


def flagged_observations(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                         commodity: str | None = None) -> DataFrame:
    """Canonical rows with their rule flags, dealt by series."""
    return quality.with_rule_flags(canonical_observations(spark, data_dir, commodity, by_series=True), today)


def validate_observations(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                          commodity: str | None = None) -> DataFrame:
    """Accepted observations (of one commodity when given): rows passing every rule, latest
    report per key."""
    return quality.accept(flagged_observations(spark, data_dir, today, commodity))


accepted_observations = validate_observations


def quarantine_rows(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Every canonical row breaking a rule, with all its rule labels."""
    return quality.quarantine(quality.with_rule_flags(canonical_observations(spark, data_dir), today))


def quality_report(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Eight counters of one validation run."""
    return quality.quality_report_one_pass(flagged_observations(spark, data_dir, today))


def audit_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations among canonical rows before validation."""
    return quality.constraint_audit(canonical_observations(spark, data_dir))


def write_validation(spark: SparkSession, data_dir: str, out_dir: str,
                     today: dt.date | None = None) -> dict[str, str]:
    """Write accepted rows, the quarantine with reasons and the quality report into a new run
    folder under ``out_dir``; returns their paths.

    The flagged rows are computed once and cached for the three writes.
    """
    out_dir = fresh_folder(out_dir)
    flagged_rows = flagged_observations(spark, data_dir, today).cache()
    try:
        accepted_rows = quality.accept(flagged_rows)
        paths = {name: f"{out_dir}/{name}" for name in ("accepted", "quarantine", "quality_report")}
        accepted_rows.write.parquet(paths["accepted"])
        quality.quarantine(flagged_rows).write.parquet(paths["quarantine"])
        accepted_back = spark.read.parquet(paths["accepted"])
        quality.quality_report(flagged_rows, accepted_back).write.json(paths["quality_report"])
        return paths
    finally:
        flagged_rows.unpersist()


INGEST_PRICE_BATCHES_SQL = f"WITH {CANONICAL} SELECT * FROM canonical"
EXTRACT_PRICE_LINES_SQL = INGEST_PRICE_BATCHES_SQL.replace("FROM price_records", "FROM price_records WHERE commodity = 'Onion'")

VALIDATE_OBSERVATIONS_SQL = f"WITH {accepted()} SELECT * FROM accepted"

QUARANTINE_ROWS_SQL = f"""WITH {CANONICAL}, {flagged()}
SELECT batch_id, line_no, landed_at, state, district, market, commodity, variety, grade,
       arrival_date, min_price, max_price, modal_price, arrival_quantity,
       concat_ws(';',
         CASE WHEN r_missing THEN 'missing_required' END,
         CASE WHEN r_nonpos THEN 'non_positive_price' END,
         CASE WHEN r_order THEN 'inconsistent_price_order' END,
         CASE WHEN r_future THEN 'future_date' END) AS quality_failure
FROM flagged WHERE r_missing OR r_nonpos OR r_order OR r_future"""

QUALITY_REPORT_SQL = f"""WITH {accepted()},
f AS (SELECT count(*) AS rows_received,
             count(*) FILTER (WHERE r_missing OR r_nonpos OR r_order OR r_future) AS rows_quarantined,
             count(*) FILTER (WHERE NOT (r_missing OR r_nonpos OR r_order OR r_future)) AS clean,
             count(*) FILTER (WHERE r_missing) AS missing_required_rows,
             count(*) FILTER (WHERE r_nonpos) AS non_positive_price_rows,
             count(*) FILTER (WHERE r_order) AS inconsistent_price_rows,
             count(*) FILTER (WHERE r_future) AS future_date_rows
      FROM flagged),
a AS (SELECT count(*) AS rows_accepted FROM accepted)
SELECT rows_received, rows_accepted, rows_quarantined, clean - rows_accepted AS duplicate_rows_removed,
       missing_required_rows, non_positive_price_rows, inconsistent_price_rows, future_date_rows
FROM f, a"""

AUDIT_TABLE_CONTRACT_SQL = f"""WITH {CANONICAL}
SELECT 'not_null' AS rule, count(*) AS violations FROM canonical
  WHERE state IS NULL OR district IS NULL OR market IS NULL OR commodity IS NULL OR variety IS NULL
     OR arrival_date IS NULL OR min_price IS NULL OR max_price IS NULL OR modal_price IS NULL
UNION ALL
SELECT 'positive_price', count(*) FROM canonical
  WHERE min_price <= 0 OR max_price <= 0 OR modal_price <= 0
UNION ALL
SELECT 'price_order', count(*) FROM canonical
  WHERE min_price IS NOT NULL AND max_price IS NOT NULL AND modal_price IS NOT NULL
    AND NOT (min_price <= modal_price AND modal_price <= max_price)
UNION ALL
SELECT 'unique_key', count(*) FROM (
  SELECT 1 FROM canonical
  WHERE state IS NOT NULL AND district IS NOT NULL AND market IS NOT NULL AND commodity IS NOT NULL
    AND variety IS NOT NULL AND arrival_date IS NOT NULL
  GROUP BY state, district, market, commodity, variety, arrival_date HAVING count(*) > 1)"""


def write_canonical_table(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the canonical observation rows (every landed line, typed) as Parquet into a new run
    folder under ``out``; returns its path."""
    path = fresh_folder(out)
    ingest_price_batches(spark, data_dir).write.parquet(path)
    return path
