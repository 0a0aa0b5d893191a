"""Statistical analyses: mean comparisons, shock episodes and survival, vegetation indices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import hypothesis, satellite, survival
from marketlens.operators.frames import materialize
from marketlens.plans.observations import validate_observations
from marketlens.plans.sqltext import accepted
from marketlens.sources.tables import read_table

DEFAULT_COMMODITY = "Onion"


def busiest_markets(acc: DataFrame, commodity: str, count: int = 2) -> list[str]:
    """The ``count`` markets with the most observations of a commodity (ties by name): the
    default pair for comparisons when none is named."""
    rows = (acc.where(F.col("commodity") == commodity).groupBy("market").count()
            .orderBy(F.desc("count"), F.asc("market")).limit(count).collect())
    if len(rows) < count:
        raise ValueError(f"fewer than {count} markets report {commodity!r}")
    return [r["market"] for r in rows]


def welch_test(spark: SparkSession, data_dir: str, market_a: str | None = None, market_b: str | None = None,
               commodity: str = DEFAULT_COMMODITY, today: dt.date | None = None) -> DataFrame:
    """Welch t-test of the mean modal price of two markets for one commodity."""
    acc = validate_observations(spark, data_dir, today, commodity)
    if market_a is None or market_b is None:
        market_a, market_b = busiest_markets(acc, commodity)
    return hypothesis.welch_test(acc, "market", "modal_price", market_a, market_b)


def daily_market_prices(acc: DataFrame, commodity: str) -> DataFrame:
    """Median modal price per market and day for one commodity."""
    return (acc.where(F.col("commodity") == commodity)
            .groupBy("market", "arrival_date").agg(F.percentile("modal_price", 0.5).alias("price")))


def paired_test(spark: SparkSession, data_dir: str, market_a: str | None = None, market_b: str | None = None,
                commodity: str = DEFAULT_COMMODITY, today: dt.date | None = None) -> DataFrame:
    """Paired t-test of the daily price difference of two markets on shared dates."""
    acc = validate_observations(spark, data_dir, today, commodity)
    if market_a is None or market_b is None:
        market_a, market_b = busiest_markets(acc, commodity)
    daily = daily_market_prices(acc.where(F.col("market").isin(market_a, market_b)), commodity)
    pairs = (daily.groupBy("arrival_date")
             .agg(F.max(F.when(F.col("market") == market_a, F.col("price"))).alias("a"),
                  F.max(F.when(F.col("market") == market_b, F.col("price"))).alias("b"))
             .select((F.col("a") - F.col("b")).alias("d")))
    return hypothesis.paired_test(pairs, "d")


def shock_episodes(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Price-shock episodes per series, ended or still open."""
    return survival.shock_episodes(validate_observations(spark, data_dir, today))


class NoEpisodesError(ValueError):
    """There are no episodes to estimate a survival curve from."""


def shock_survival_curve(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Kaplan-Meier curve of shock-episode duration."""
    # Episodes are few (one row per episode): write them once, then test and use them.
    episodes = materialize(survival.shock_episodes(validate_observations(spark, data_dir, today)))
    if episodes.isEmpty():
        raise NoEpisodesError("no price-shock episodes")
    return survival.kaplan_meier(episodes)


def shock_survival_by_commodity(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Kaplan-Meier curves of shock-episode duration, one per commodity."""
    episodes = survival.shock_episodes(validate_observations(spark, data_dir, today))
    return survival.kaplan_meier(episodes, by=["commodity"])


def vegetation_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI and EVI for every pixel of every scene."""
    return satellite.pixel_indices(read_table(spark, data_dir, "field_scenes"))


def field_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scene NDVI centre, spread, tails and healthy share over valid pixels."""
    return satellite.field_summary(read_table(spark, data_dir, "field_scenes"))


_ACC = accepted()

EPISODES_CTE = f"""{_ACC},
f AS (SELECT state, district, market, commodity, variety, arrival_date,
             coalesce(modal_price / lag(modal_price, 7) OVER w - 1 >= 0.15, false) AS s,
             lead(arrival_date) OVER w IS NOT NULL AS has_next
      FROM accepted WINDOW w AS (PARTITION BY state, district, market, commodity, variety ORDER BY arrival_date)),
g AS (SELECT *, sum(CASE WHEN s AND NOT coalesce(prev_s, false) THEN 1 ELSE 0 END) OVER (
                  PARTITION BY state, district, market, commodity, variety ORDER BY arrival_date) AS island
      FROM (SELECT *, lag(s) OVER (PARTITION BY state, district, market, commodity, variety ORDER BY arrival_date) AS prev_s
            FROM f)),
ep AS (
  SELECT state, district, market, commodity, variety, min(arrival_date) AS start_date, max(arrival_date) AS end_date,
         CAST(max(arrival_date) - min(arrival_date) + 1 AS INTEGER) AS duration_days,
         CAST(arg_max(has_next, arrival_date) AS INTEGER) AS event_observed
  FROM g WHERE s GROUP BY state, district, market, commodity, variety, island)"""

SHOCK_EPISODES_SQL = f"WITH {EPISODES_CTE} SELECT * FROM ep"

_KM = """c AS (SELECT {g} CAST(duration_days AS DOUBLE) AS time, count(*) FILTER (WHERE event_observed = 1) AS events,
             count(*) FILTER (WHERE event_observed = 0) AS censored, count(*) AS n
      FROM ep WHERE duration_days > 0 GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY {p}) - coalesce(sum(n) OVER (PARTITION BY {p} ORDER BY time
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS at_risk FROM c),
k AS (SELECT *, exp(sum(ln(greatest(1 - events / at_risk, 1e-300))) OVER (PARTITION BY {p} ORDER BY time)) AS sv,
             bool_or(events = at_risk) OVER (PARTITION BY {p} ORDER BY time) AS zero FROM r)
SELECT {g} 0.0 AS time, sum(n) AS at_risk, 0 AS events, 0 AS censored, 1.0 AS survival_probability FROM c {gb}
UNION ALL
SELECT {g} time, at_risk, events, censored, CASE WHEN zero THEN 0.0 ELSE sv END FROM k"""

SHOCK_SURVIVAL_CURVE_SQL = f"WITH {EPISODES_CTE}, " + _KM.format(g="", p="1", gb="")

SHOCK_SURVIVAL_BY_COMMODITY_SQL = f"WITH {EPISODES_CTE}, " + _KM.format(g="commodity,", p="commodity",
                                                                         gb="GROUP BY commodity")

VEGETATION_INDICES_SQL = """WITH p AS (
  SELECT scene_id, CAST(i - 1 AS INTEGER) AS pixel, CAST(nir[i] AS DOUBLE) AS nir, CAST(red[i] AS DOUBLE) AS red,
         CAST(blue[i] AS DOUBLE) AS blue
  FROM field_scenes, range(1, len(nir) + 1) t(i))
SELECT scene_id, pixel, nir, red, blue,
       CASE WHEN isfinite(nir) AND isfinite(red) AND abs(nir + red) > 1e-12 THEN (nir - red) / (nir + red) END AS ndvi,
       CASE WHEN isfinite(nir) AND isfinite(red) AND isfinite(blue) AND abs(nir + 6 * red - 7.5 * blue + 1) > 1e-12
            THEN 2.5 * (nir - red) / (nir + 6 * red - 7.5 * blue + 1) END AS evi
FROM p"""

FIELD_INDEX_SUMMARY_SQL = f"""WITH v AS (SELECT * FROM ({VEGETATION_INDICES_SQL}))
SELECT s.scene_id, s.field_id, s.acquired_on, CAST(count(*) AS INTEGER) AS valid_pixels, avg(ndvi) AS mean,
       quantile_cont(ndvi, 0.5) AS median, stddev_pop(ndvi) AS std, quantile_cont(ndvi, 0.1) AS p10,
       quantile_cont(ndvi, 0.9) AS p90, avg(CASE WHEN ndvi >= 0.5 THEN 1.0 ELSE 0.0 END) AS healthy_fraction
FROM v JOIN field_scenes s USING (scene_id) WHERE ndvi IS NOT NULL GROUP BY ALL"""
