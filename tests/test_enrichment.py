"""Station weather by date alone, crop health as known on the day, and filters on landed lines."""

from __future__ import annotations

import datetime as dt

import pytest
from marketlens.sources.prices import read_price_records


def day(k: int) -> dt.date:
    return dt.date(2024, 1, k)


def test_unknown_filter_column_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="colour"):
        read_price_records(spark, sf001, {"colour": "red"})
    assert read_price_records(spark, sf001, {"commodity": "no such crop"}).isEmpty()
