"""Allocation against brute force, ranking ties, survival, networks, drift, tests and indices."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions.distributions import t_ppf, t_sf_two_sided
from marketlens.operators import drift, hypothesis, network, satellite, survival

CANDS = ("commodity string, target_date date, market string, prediction_id bigint, predicted_price double, "
         "distance_km double, shock_probability double, anomaly_score double, storage_capacity_qtl double, "
         "transport_cost double, expected_net_price double")


def _cands(spark, batches):
    rows = []
    for b, markets in enumerate(batches):
        for i, (net, p, cap, anomaly) in enumerate(markets):
            rows.append(("Onion", dt.date(2024, 1, 1 + b), f"m{i}", b * 10 + i, net, 0.0, p, anomaly, cap, 0.0, net))
    return spark.createDataFrame(rows, CANDS)


def _brute_value(utils, ubs, q):
    """Best value over the vertices of {sum x = q, 0 <= x <= ub} (one free coordinate)."""
    best = None
    n = len(utils)
    for free in range(n):
        for fixed in itertools.product(*[(0.0, ubs[i]) for i in range(n) if i != free]):
            x = list(fixed)
            x.insert(free, q - sum(fixed))
            if -1e-9 <= x[free] <= ubs[free] + 1e-9:
                v = sum(u * xi for u, xi in zip(utils, x))
                best = v if best is None else max(best, v)
    return best


ACC = ("state string, district string, market string, commodity string, variety string, arrival_date date, "
       "modal_price double")


def test_episodes_open_and_closed_and_km(spark):
    prices = [100.0] * 8 + [120.0, 125.0, 100.0, 100.0] + [100.0] * 3 + [150.0, 160.0]
    rows = [("S", "D", "M", "Onion", "Red", dt.date(2024, 1, 1) + dt.timedelta(days=3 * i), p)
            for i, p in enumerate(prices)]
    eps = survival.shock_episodes(spark.createDataFrame(rows, ACC)).orderBy("start_date").collect()
    assert len(eps) == 2
    assert eps[0]["event_observed"] == 1 and eps[0]["duration_days"] == 4  # two rows three days apart
    assert eps[1]["event_observed"] == 0  # open at the end of data
    km = survival.kaplan_meier(spark.createDataFrame(
        [(1, 1), (2, 0), (2, 1), (3, 1), (5, 0)], "duration_days int, event_observed int")).orderBy("time").collect()
    surv = [r["survival_probability"] for r in km]
    assert km[0]["time"] == 0.0 and km[0]["at_risk"] == 5 and surv[0] == 1.0
    assert surv[1] == pytest.approx(0.8) and surv[2] == pytest.approx(0.8 * (1 - 1 / 4))
    assert all(a >= b for a, b in zip(surv, surv[1:]))


def test_blocked_correlation_matches_pairwise(spark):
    rng = np.random.default_rng(2)
    rows = []
    markets = [f"m{i}" for i in range(7)]
    for i, m in enumerate(markets):
        for idx in range(1, 80):
            if rng.uniform() < 0.8:
                r = 0.0 if m == "m6" else float(rng.normal() + (0.8 * idx % 3 if i < 3 else 0))
                rows.append(("Onion", m, idx, r))
    ret = spark.createDataFrame(rows, "commodity string, market string, idx int, ret double")
    got = network.pair_correlations(ret, ["commodity"], 0, False, 5, block_size=2).toPandas()
    pdf = pd.DataFrame(rows, columns=["c", "m", "idx", "r"]).pivot(index="idx", columns="m", values="r")
    expect = {}
    for a, b in itertools.combinations(markets, 2):
        both = pdf[[a, b]].dropna()
        if len(both) >= 5 and both[a].std() > 0 and both[b].std() > 0:
            expect[(a, b)] = (len(both), np.corrcoef(both[a], both[b])[0, 1])
    assert len(got) == len(expect)
    for r in got.itertuples():
        n, c = expect[(r.source_market, r.target_market)]
        assert r.n == n and r.correlation == pytest.approx(c, abs=1e-9)
    lagged = network.pair_correlations(ret, ["commodity"], 1, True, 5, block_size=3).toPandas()
    a, b = "m0", "m1"
    shifted = pd.concat([pdf[a].shift(1), pdf[b]], axis=1).dropna()
    row = lagged[(lagged.source_market == a) & (lagged.target_market == b)].iloc[0]
    assert row.n == len(shifted) and row.correlation == pytest.approx(np.corrcoef(shifted[a], shifted[b])[0, 1])


def test_series_are_replicated_whole_and_once_per_block(spark):
    returns = spark.range(300).selectExpr("concat('c', id % 2) commodity", "concat('m', id % 6) market",
                                          "cast(id div 6 as int) idx", "rand(1) ret")
    rows = network._blocked(returns, ["commodity"], 2).collect()
    assert len(rows) == 2 * 3 * 2 and all(len(r["idx"]) == len(r["ret"]) == 50 for r in rows)


def test_psi_alerts_on_a_two_sigma_shift(spark):
    rng = np.random.default_rng(0)
    rows = [("x", "reference", float(v)) for v in rng.normal(0, 1, 2000)]
    rows += [("x", "current", float(v)) for v in rng.normal(2, 1, 2000)]
    rep = drift.drift_report(spark.createDataFrame(rows, "feature string, side string, value double")).collect()[0]
    assert rep["psi"] > 0.25 and rep["status"] == "alert" and rep["ks_p_value"] < 1e-6
    ref = np.array([v for _, s, v in rows if s == "reference"]); cur = np.array([v for _, s, v in rows if s == "current"])
    grid = np.sort(np.concatenate([ref, cur]))
    ks = np.max(np.abs(np.searchsorted(np.sort(ref), grid, "right") / 2000 - np.searchsorted(np.sort(cur), grid, "right") / 2000))
    assert rep["ks_statistic"] == pytest.approx(ks)


def test_t_distribution_and_tests(spark):
    assert t_ppf(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-9)
    assert t_sf_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)
    a = [10.0, 12.0, 11.0, 13.0, 12.5]
    b = [8.0, 9.0, 10.5, 9.5, 8.5, 9.0]
    df = spark.createDataFrame([("a", v) for v in a] + [("b", v) for v in b] + [("a", None)], "g string, v double")
    row = hypothesis.welch_test(df, "g", "v", "a", "b").collect()[0]
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    se = math.sqrt(va + vb)
    dfw = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert row["standard_error"] == pytest.approx(se)
    assert row["p_value"] == pytest.approx(t_sf_two_sided((np.mean(a) - np.mean(b)) / se, dfw))
    assert row["ci_high"] - row["mean_difference"] == pytest.approx(t_ppf(0.975, 4) * se)
    with pytest.raises(hypothesis.TooFewValuesError):
        hypothesis.welch_test(df, "g", "v", "a", "c")


def test_indices_guard_zero_and_missing(spark):
    scenes = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, 1), [0.8, 0.0, float("nan"), 0.5], [0.2, 0.0, 0.1, 0.5], None)],
        "scene_id long, field_id long, acquired_on date, nir array<float>, red array<float>, blue array<float>")
    px = satellite.pixel_indices(scenes).orderBy("pixel").collect()
    assert px[0]["ndvi"] == pytest.approx(0.6, rel=1e-6) and px[1]["ndvi"] is None and px[2]["ndvi"] is None
    assert all(p["evi"] is None for p in px)
    summary = satellite.field_summary(scenes).collect()[0]
    assert summary["valid_pixels"] == 2 and summary["median"] == pytest.approx(0.3, rel=1e-6)
    assert summary["healthy_fraction"] == 0.5


def test_approximate_median_stays_in_rank_band(spark):
    from marketlens.operators.reports import approx_monthly_medians

    rng = np.random.default_rng(9)
    vals = rng.integers(100, 5000, size=5000).astype(float)
    rows = [("Onion", dt.date(2024, 1 + (i % 3), 1), float(v)) for i, v in enumerate(vals)]
    acc = spark.createDataFrame(rows, "commodity string, arrival_date date, modal_price double")
    for r in approx_monthly_medians(acc).collect():
        month = int(r["month"][-2:])
        group = np.sort(vals[[i for i in range(len(vals)) if 1 + (i % 3) == month]])
        n = len(group)
        ranks = np.nonzero(group == r["approx_median_modal_price"])[0] + 1
        assert r["rows"] == n and any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_exact_ks_values_match_all_orders():
    for n, m in ((1, 1), (3, 3), (2, 5), (5, 4)):
        gaps = []
        for places in itertools.combinations(range(n + m), n):
            first = [sum(p <= k for p in places) for k in range(n + m)]
            gaps.append(max(abs(i / n - (k + 1 - i) / m) for k, i in enumerate(first)))
        for d in set(gaps):
            share = sum(g >= d - 1e-9 for g in gaps) / len(gaps)
            assert drift.exact_ks_p_value(d, n, m) == pytest.approx(share, rel=1e-12)
    assert drift.exact_ks_p_value(0.0, 4, 6) == 1.0
    assert drift.exact_ks_p_value(1.0, 60, 60) == pytest.approx(2 / math.comb(120, 60), rel=1e-9)


def test_paired_differences(spark):
    pairs = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "d double")
    row = hypothesis.paired_test(pairs).first()
    assert row["n_pairs"] == 4 and row["mean_difference"] == 2.5
    assert row["test_statistic"] == pytest.approx(15 ** 0.5)
    assert row["p_value"] == pytest.approx(0.030466, abs=1e-5)
    assert (row["ci_low"], row["ci_high"]) == (pytest.approx(0.445739, abs=1e-5), pytest.approx(4.554261, abs=1e-5))
    with pytest.raises(hypothesis.TooFewValuesError):
        hypothesis.paired_test(pairs.limit(2))
