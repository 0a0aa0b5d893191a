"""Leakage-safe supervised feature table.

Lags and rolling statistics count observations (rows) of a series, never calendar days; the
target is the series' price exactly ``h`` calendar days later. Every window shares one
specification -- partition by series, order by date -- so the whole table costs a single
shuffle and a single sort, and the future target is read with a range frame on the same window
instead of a self-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.prices import KEY, SERIES

DEFAULT_LAGS = (1, 7, 14, 28)
DEFAULT_WINDOWS = (7, 14, 28)
DEFAULT_HORIZON = 7
DEFAULT_THRESHOLD = 0.15

BASE_COLUMNS = ("state", "district", "market", "commodity", "variety", "grade", "arrival_date",
                "min_price", "max_price", "modal_price", "arrival_quantity")
CALENDAR_COLUMNS = ("year", "month", "day_of_month", "day_of_week", "week_of_year", "quarter",
                    "is_weekend", "day_of_year_sin", "day_of_year_cos")
TARGET_COLUMNS = ("target_modal_price", "target_return", "target_price_shock")


def calendar_features(date: Column) -> list[Column]:
    """Calendar columns: ISO week, Monday = 0, weekend flag and a smooth day-of-year cycle."""
    angle = 2 * math.pi * F.dayofyear(date) / 365.25
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day_of_month"),
        F.weekday(date).alias("day_of_week"),
        F.weekofyear(date).alias("week_of_year"),
        F.quarter(date).alias("quarter"),
        (F.weekday(date) >= 5).cast("int").alias("is_weekend"),
        F.sin(angle).alias("day_of_year_sin"),
        F.cos(angle).alias("day_of_year_cos"),
    ]


def _middle(ordered: Column) -> Column:
    """Median of a sorted array, the mean of the middle pair if its size is even."""
    last = F.size(ordered) - 1
    return (F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))) / 2


def _gated(stat: Column, count: Column, minimum: int) -> Column:
    return F.when(count >= minimum, stat)


def build_supervised(accepted: DataFrame, horizon: int = DEFAULT_HORIZON,
                     threshold: float = DEFAULT_THRESHOLD, lags=DEFAULT_LAGS,
                     windows=DEFAULT_WINDOWS, drop_incomplete: bool = True, extra=()) -> DataFrame:
    """Feature table of one row per observation (or per complete observation).

    Columns named in ``extra`` are kept as they are."""
    if horizon < 1:
        raise ValueError("horizon must be at least one day")
    series = Window.partitionBy(*SERIES).orderBy("arrival_date")
    price = F.col("modal_price")
    arrivals = F.col("arrival_quantity")

    cols = [F.col(c) for c in BASE_COLUMNS]
    cols += calendar_features(F.col("arrival_date"))
    cols += [F.lag(price, k).over(series).alias(f"price_lag_{k}") for k in lags]
    for w in windows:
        frame = series.rowsBetween(-w, -1)
        n = F.count(price).over(frame)
        minimum = max(2, w // 2)
        cols += [
            _gated(F.avg(price).over(frame), n, minimum).alias(f"price_roll_mean_{w}"),
            _gated(F.stddev_samp(price).over(frame), n, minimum).alias(f"price_roll_std_{w}"),
            F.sort_array(F.collect_list(price).over(frame)).alias(f"price_roll_median_{w}"),
        ]
    arrival_frame = series.rowsBetween(-7, -1)
    cols += [
        F.lag(arrivals, 1).over(series).alias("arrival_lag_1"),
        _gated(F.avg(arrivals).over(arrival_frame), F.count(arrivals).over(arrival_frame), 3)
        .alias("arrival_roll_mean_7"),
        price.alias("current_modal_price"),
        (F.col("max_price") - F.col("min_price")).alias("price_spread"),
        ((price - F.col("min_price")) / F.nullif(F.col("max_price") - F.col("min_price"), F.lit(0.0)))
        .alias("modal_position"),
        # Keys are unique per series and day, so the frame [h, h] days ahead holds 0 or 1 row.
        F.expr(f"max(modal_price) OVER (PARTITION BY {', '.join(SERIES)} ORDER BY arrival_date "
               f"RANGE BETWEEN {int(horizon)} FOLLOWING AND {int(horizon)} FOLLOWING)").alias("target_modal_price"),
    ]
    table = accepted.select(*cols, *extra)
    for w in windows:  # from the sorted prices, each frame's median
        prices = F.col(f"price_roll_median_{w}")
        table = table.withColumn(f"price_roll_median_{w}", _gated(_middle(prices), F.size(prices), max(2, w // 2)))
    ret = F.col("target_modal_price") / F.col("current_modal_price") - 1
    table = table.withColumn("target_return", ret).withColumn(
        "target_price_shock", F.coalesce(F.col("target_return") >= threshold, F.lit(False)).cast("int"))
    if drop_incomplete:
        needed = ["target_modal_price"] + [f"price_lag_{k}" for k in (1, 7) if k in lags]
        table = table.dropna(subset=needed)
    return table


def feature_columns(lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> list[str]:
    """Column order of the feature table for the given parameters."""
    out = list(BASE_COLUMNS) + list(CALENDAR_COLUMNS) + [f"price_lag_{k}" for k in lags]
    for w in windows:
        out += [f"price_roll_mean_{w}", f"price_roll_std_{w}", f"price_roll_median_{w}"]
    out += ["arrival_lag_1", "arrival_roll_mean_7", "current_modal_price", "price_spread",
            "modal_position"] + list(TARGET_COLUMNS)
    return out


__all__ = ["build_supervised", "feature_columns", "KEY"]
