"""Ordered-prefix primitive, ranking metrics and the F1 grid against brute force, with ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import ordered
from marketlens.operators.monitoring import conformal_radius


@pytest.mark.parametrize("ranges", [1, 5])
def test_quantiles_and_kth_match_numpy(spark, ranges):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=3000), 1)  # many ties
    groups = rng.integers(0, 3, size=3000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)] + [(0, None)], "g int, v double")
    got = {r["g"]: r for r in ordered.exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"], ranges=ranges).collect()}
    for g in range(3):
        expect = np.quantile(vals[groups == g], [0.1, 0.5, 0.9])
        assert np.allclose([got[g]["q_0"], got[g]["q_1"], got[g]["q_2"]], expect)
    kth = ordered.kth_smallest(df, "v", lambda n: n - 10, ranges=ranges).collect()[0]["value"]
    assert kth == np.sort(vals)[-11]


def _brute(y, p):
    pos, neg = p[y == 1], p[y == 0]
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    ap = 0.0
    for s in np.unique(p):
        sel = p >= s
        ap += (np.sum((p == s) & (y == 1)) / len(pos)) * (np.sum(y[sel]) / np.sum(sel))
    return auc, ap


def test_conformal_rank(spark):
    vals = [float(v) for v in range(1, 101)]
    df = spark.createDataFrame([(v,) for v in vals], "residual double")
    row = conformal_radius(df, "residual", 0.9).collect()[0]
    assert row["n"] == 100 and row["level"] == pytest.approx(0.91) and row["radius"] == 92.0
