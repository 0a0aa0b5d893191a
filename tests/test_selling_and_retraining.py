"""Selling plans and the evidence for retraining on rows with a known answer."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import drift

PREDICTIONS = ("state string, district string, market string, commodity string, variety string, arrival_date date, "
               "predicted_price double, shock_probability double, anomaly_score double")
SITES = "market_id long, state string, district string, market string, latitude double, longitude double, storage_capacity_qtl double"


def test_psi_and_runs_per_group(spark):
    base = [("a", None, float(i)) for i in range(100)]
    same, moved = [float(i) for i in range(100)], [95.0 + i / 100 for i in range(100)]
    months = {10: same, 11: moved, 12: moved, 14: moved, 15: same}
    rows = spark.createDataFrame(base + [("a", m, v) for m, values in months.items() for v in values] + [("new", 10, 1.0), ("a", 10, None)],
                                 "g string, month int, v double")
    psi = drift.psi_by_period(rows, "g", "month", "v")
    found = {r["month"]: r["psi"] for r in psi.collect()}
    assert set(found) == set(months) and found[10] == pytest.approx(0, abs=1e-9) and found[11] > 5
    assert [tuple(r) for r in drift.alert_runs(psi, "g", "month").collect()] == [("a", pytest.approx(0, abs=1e-9), 3, 2)]
