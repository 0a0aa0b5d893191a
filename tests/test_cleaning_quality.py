"""Coercion and quality rules on literal rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions.cleaning import clean_text, mixed_date, plain_number
from marketlens.operators import quality
from marketlens.sources.prices import canonicalise_prices

RAW = ("batch_id bigint, line_no int, landed_at timestamp, source_file string, state string, district string, "
       "market string, commodity string, variety string, grade string, arrival_date string, min_price string, "
       "max_price string, modal_price string, arrivals_tonnes double")


def test_text_number_date_coercion(spark):
    rows = [(" Onion\t", "1850", "2026-06-01"), ("nan", "1,850", "02/06/2026"), ("None", "NaN", "31/02/2023"),
            ("", " 12.50 ", "2023-13-05"), ("ONION", "-5", "3 Jan 2022"), (None, "inf", "2022-01-05 10:00"),
            ("a  b", "1e3", "N/A"), (" x　", "+7", "5.1.2024")]
    df = spark.createDataFrame(rows, "t string, n string, d string")
    out = df.select(clean_text("t").alias("t"), plain_number("n").alias("n"), mixed_date("d").alias("d")).collect()
    assert [r["t"] for r in out] == ["Onion", None, None, None, "ONION", None, "a  b", "x"]
    assert [r["n"] for r in out] == [1850.0, None, None, 12.5, -5.0, None, None, 7.0]
    assert [r["d"] for r in out] == [dt.date(2026, 6, 1), dt.date(2026, 6, 2), None, None, dt.date(2022, 1, 3),
                                     dt.date(2022, 1, 5), None, dt.date(2024, 1, 5)]


def _raw(spark, rows):
    ts = dt.datetime(2024, 1, 10)
    full = [(b, ln, ts + dt.timedelta(hours=h), "f.csv", "S", "D", "M", "Onion", "Red", "FAQ", d, mn, mx, md, q)
            for b, ln, h, d, mn, mx, md, q in rows]
    return canonicalise_prices(spark.createDataFrame(full, RAW))


def test_rules_reasons_and_latest_report(spark):
    rows = [
        (1, 1, 0, "01/01/2024", "10", "30", "20", None),      # clean, later corrected
        (2, 1, 5, "01/01/2024", "11", "31", "21", 5.0),       # correction: latest landed_at wins
        (1, 2, 0, "02/01/2024", "10", "30", None, None),      # null modal: missing + inconsistent
        (1, 3, 0, "03/01/2024", "-1", "30", "20", None),      # non-positive
        (1, 4, 0, "04/01/2024", "25", "30", "20", None),      # min above modal
        (1, 5, 0, "01/01/2034", "10", "30", "20", None),      # ten-year typo: future
        (1, 6, 0, "junk", "10", "30", "20", None),            # bad date: missing
        (1, 1, 0, "01/01/2024", "10", "30", "20", None),      # exact copy of a landed line
    ]
    flagged = quality.with_rule_flags(_raw(spark, rows), dt.date(2026, 1, 1))
    reasons = {r["line_no"]: r["quality_failure"] for r in quality.quarantine(flagged).collect()}
    assert reasons == {2: "missing_required;inconsistent_price_order", 3: "non_positive_price",
                       4: "inconsistent_price_order", 5: "future_date", 6: "missing_required"}
    acc = quality.accept(flagged).collect()
    assert len(acc) == 1 and acc[0]["modal_price"] == 21.0 and acc[0]["batch_id"] == 2
    rep = quality.quality_report(flagged, quality.accept(flagged)).collect()[0].asDict()
    assert rep["rows_received"] == 8 and rep["rows_quarantined"] == 5 and rep["rows_accepted"] == 1
    assert rep["rows_received"] == rep["rows_accepted"] + rep["rows_quarantined"] + rep["duplicate_rows_removed"]
    assert rep["missing_required_rows"] == 2 and rep["inconsistent_price_rows"] == 2
    assert quality.quality_report_one_pass(flagged).collect()[0].asDict() == rep


def test_constraint_audit_counts_repeated_keys(spark):
    rows = [(1, 1, 0, "01/01/2024", "10", "30", "20", None), (1, 2, 1, "01/01/2024", "12", "30", "20", None),
            (1, 3, 0, "02/01/2024", None, "30", "20", None), (1, 4, 0, "03/01/2024", "40", "30", "20", None)]
    audit = {r["rule"]: r["violations"] for r in quality.constraint_audit(_raw(spark, rows)).collect()}
    assert audit == {"not_null": 1, "positive_price": 0, "price_order": 1, "unique_key": 1}
