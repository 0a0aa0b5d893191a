"""Feature table semantics on an irregular series: row lags, gated rolling stats, exact-day target."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans.features import build_feature_table
from marketlens.operators import features

ACC = ("state string, district string, market string, commodity string, variety string, grade string, "
       "arrival_date date, min_price double, max_price double, modal_price double, arrival_quantity double, "
       "batch_id bigint, line_no int, landed_at timestamp")


def _series(spark, days, prices, spread=10.0):
    base = dt.date(2024, 1, 1)
    rows = [("S", "D", "M", "Onion", "Red", "FAQ", base + dt.timedelta(days=d), p - spread, p + spread if spread else p,
             p, None if i % 2 else 1.0, 1, i, dt.datetime(2024, 6, 1)) for i, (d, p) in enumerate(zip(days, prices))]
    return spark.createDataFrame(rows, ACC)


def d(k: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=k)


def test_row_lags_and_exact_calendar_target(spark):
    days = [0, 1, 2, 3, 5, 7, 8, 9, 10, 12, 14, 30, 37]  # irregular, with a 16-day gap
    prices = [100.0 + i for i in range(len(days))]
    table = features.build_supervised(_series(spark, days, prices), drop_incomplete=False)
    rows = {r["arrival_date"]: r for r in table.collect()}
    assert rows[d(1)]["price_lag_1"] == 100.0
    assert rows[d(12)]["price_lag_7"] == prices[days.index(12) - 7]  # seven rows back, not seven days
    assert rows[d(0)]["target_modal_price"] == prices[days.index(7)]  # exactly seven calendar days later
    assert rows[d(1)]["target_modal_price"] == prices[days.index(8)]
    assert rows[d(2)]["target_modal_price"] == prices[days.index(9)]
    assert rows[d(4 - 1)]["target_modal_price"] == prices[days.index(10)]
    assert rows[d(12)]["target_modal_price"] is None and rows[d(12)]["target_price_shock"] == 0
    assert rows[d(30)]["target_modal_price"] == prices[days.index(37)]
    # Rolling mean over the 7 rows before, null below 3 values.
    assert rows[d(2)]["price_roll_mean_7"] is None
    assert rows[d(3)]["price_roll_mean_7"] == sum(prices[:3]) / 3
    assert rows[d(3)]["price_roll_median_7"] == prices[1]
    complete = features.build_supervised(_series(spark, days, prices)).collect()
    assert all(r["price_lag_7"] is not None and r["target_modal_price"] is not None for r in complete)


def test_zero_spread_and_shock_flag(spark):
    days = list(range(0, 20))
    prices = [100.0] * 10 + [130.0] * 10
    table = features.build_supervised(_series(spark, days, prices, spread=0.0), drop_incomplete=False)
    rows = {r["arrival_date"]: r for r in table.collect()}
    assert all(r["modal_position"] is None for r in rows.values())
    assert rows[dt.date(2024, 1, 4)]["target_price_shock"] == 1  # 130 / 100 - 1 >= 0.15
    assert rows[dt.date(2024, 1, 1)]["target_price_shock"] == 0


def test_rolling_mean_and_profiles_across_busy_and_quiet_days(spark):
    import pandas as pd

    from marketlens.operators import reports

    rows = []
    for day in range(6):
        varieties = ["a", "b", "c", "d", "e", "f", "g", "h", "i"] if day == 2 else ["a"]
        for j, v in enumerate(varieties):
            rows.append(("S", "D", "M", "Onion", v, "FAQ", dt.date(2024, 1, 1 + day), 1.0, 999.0,
                         float(10 + day * 10 + j), 1.0 + j, 1, j, dt.datetime(2024, 6, 1)))
    acc = spark.createDataFrame(rows, ACC)
    got = reports.rolling_mean_by_market(acc, 7).toPandas().sort_values(["arrival_date", "variety"])
    pdf = pd.DataFrame(rows, columns=[f.split()[0] for f in ACC.split(", ")]).sort_values(
        ["arrival_date", "state", "district", "variety"])
    expect = pdf["modal_price"].rolling(7, min_periods=1).mean().to_numpy()
    assert got["rolling_mean_7_observations"].to_numpy() == pytest.approx(expect)
    prof = reports.market_profiles(acc).collect()[0]
    prices = pdf.sort_values(["arrival_date", "district", "commodity", "variety"])["modal_price"].to_numpy()
    assert prof["price_volatility"] == pytest.approx(pd.Series(prices[1:] / prices[:-1] - 1).std())
    assert prof["observation_count"] == len(rows)


def test_feature_windows_share_one_shuffle(spark, tmp_path):
    rows = [("S", "D", f"M{i % 3}", "Onion", "Red", "FAQ", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 3.0, 2.0,
             None, 1, i, dt.datetime(2024, 6, 1)) for i in range(60)]
    path = str(tmp_path / "acc")
    spark.createDataFrame(rows, ACC).write.parquet(path)
    table = features.build_supervised(spark.read.parquet(path))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_raw_lines_to_features_in_one_shuffle_and_sort(spark, sf001):
    table = build_feature_table(spark, sf001)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
