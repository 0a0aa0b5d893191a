"""Market segments of clearly separate price profiles."""

from __future__ import annotations

import pytest

from marketlens.models.segmentation import TooFewProfilesError, segment_markets

PROFILE = "state string, market string, mean_price double, price_volatility double, observation_count long, mean_arrivals double"


def test_separate_profiles_form_segments(spark):
    rows = [("S", f"{kind}{i}", 1000.0 * kind + i, 0.1 * kind, 100 * kind + i, 10.0 * kind) for kind in (1, 5, 9) for i in range(4)]
    found = segment_markets(spark.createDataFrame(rows, PROFILE), k=3, restarts=5).collect()
    assert len(found) == len(rows)
    segments = {(r["market"][0], r["cluster"]) for r in found}
    assert len(segments) == 3 and len({c for _, c in segments}) == 3


def test_too_few_profiles(spark):
    with pytest.raises(TooFewProfilesError):
        segment_markets(spark.createDataFrame([("S", "M", 1.0, 1.0, 1, 1.0)], PROFILE), k=3)
