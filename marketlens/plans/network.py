"""Market co-movement networks: correlation edges, lead-lag edges and centrality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import network
from marketlens.operators.frames import materialize
from marketlens.plans.analysis import DEFAULT_COMMODITY
from marketlens.plans.observations import validate_observations
from marketlens.plans.sqltext import accepted


def commodity_returns(spark: SparkSession, data_dir: str, commodity: str | None,
                      today: dt.date | None = None) -> DataFrame:
    acc = validate_observations(spark, data_dir, today, commodity)
    # Both reduced tables feed several branches (date index, blocks), so each is written once.
    prices = materialize(network.daily_prices(acc))
    return materialize(network.index_returns(prices))


def correlation_edges(spark: SparkSession, data_dir: str, commodity: str = DEFAULT_COMMODITY,
                      min_days: int = 30, min_abs_correlation: float = 0.55,
                      today: dt.date | None = None) -> DataFrame:
    """Market pairs of one commodity whose daily returns move together strongly."""
    edges = network.correlation_edges(commodity_returns(spark, data_dir, commodity, today), ["commodity"],
                                      min_days, min_abs_correlation)
    return edges.drop("commodity")


def lead_lag_edges(spark: SparkSession, data_dir: str, commodity: str = DEFAULT_COMMODITY, lag: int = 1,
                   min_pairs: int = 30, min_correlation: float = 0.25, today: dt.date | None = None) -> DataFrame:
    """Ordered market pairs where the source's return leads the target's by ``lag`` index days."""
    edges = network.lead_lag_edges(commodity_returns(spark, data_dir, commodity, today), ["commodity"], lag,
                                   min_pairs, min_correlation)
    return edges.drop("commodity")


def market_centrality(spark: SparkSession, data_dir: str, commodity: str = DEFAULT_COMMODITY,
                      today: dt.date | None = None) -> DataFrame:
    """Summed edge weight and number of linked markets in the co-movement network."""
    return network.centrality(correlation_edges(spark, data_dir, commodity, today=today))


def market_network_by_commodity(spark: SparkSession, data_dir: str, min_days: int = 30,
                                min_abs_correlation: float = 0.55, today: dt.date | None = None) -> DataFrame:
    """The co-movement network of every commodity, in one job."""
    return network.correlation_edges(commodity_returns(spark, data_dir, None, today), ["commodity"],
                                     min_days, min_abs_correlation)


RETURNS_CTE = f"""{accepted()},
p AS (SELECT commodity, market, arrival_date, median(modal_price) AS price FROM accepted GROUP BY ALL),
ix AS (SELECT commodity, arrival_date, dense_rank() OVER (PARTITION BY commodity ORDER BY arrival_date) AS idx
       FROM (SELECT DISTINCT commodity, arrival_date FROM p)),
pi AS (SELECT p.*, ix.idx FROM p JOIN ix USING (commodity, arrival_date)),
r AS (SELECT a.commodity, a.market, a.idx, a.price / b.price - 1 AS ret
      FROM pi a JOIN pi b ON a.commodity = b.commodity AND a.market = b.market AND b.idx = a.idx - 1)"""

_EDGES = """e AS (SELECT x.commodity, x.market AS source_market, y.market AS target_market,
             corr(x.ret, y.ret) AS c, count(*) AS shared_days
      FROM r x JOIN r y ON x.commodity = y.commodity AND x.idx = y.idx AND x.market < y.market
      GROUP BY ALL)"""

MARKET_NETWORK_BY_COMMODITY_SQL = f"""WITH {RETURNS_CTE}, {_EDGES}
SELECT commodity, source_market, target_market, c AS correlation, abs(c) AS absolute_weight, shared_days
FROM e WHERE shared_days >= 30 AND NOT isnan(c) AND abs(c) >= 0.55"""

CORRELATION_EDGES_SQL = f"""WITH {RETURNS_CTE}, {_EDGES}
SELECT source_market, target_market, c AS correlation, abs(c) AS absolute_weight, shared_days
FROM e WHERE commodity = 'Onion' AND shared_days >= 30 AND NOT isnan(c) AND abs(c) >= 0.55"""

LEAD_LAG_EDGES_SQL = f"""WITH {RETURNS_CTE},
e AS (SELECT x.market AS source_market, y.market AS target_market, corr(x.ret, y.ret) AS c, count(*) AS n
      FROM r x JOIN r y ON x.commodity = y.commodity AND y.idx = x.idx + 1 AND x.market <> y.market
      WHERE x.commodity = 'Onion' GROUP BY ALL)
SELECT source_market, target_market, 1 AS lag_days, c AS correlation FROM e
WHERE n >= 30 AND NOT isnan(c) AND c >= 0.25"""

MARKET_CENTRALITY_SQL = f"""WITH {RETURNS_CTE}, {_EDGES},
k AS (SELECT source_market, target_market, abs(c) AS w FROM e
      WHERE commodity = 'Onion' AND shared_days >= 30 AND NOT isnan(c) AND abs(c) >= 0.55),
b AS (SELECT source_market AS market, target_market AS other, w FROM k
      UNION ALL SELECT target_market, source_market, w FROM k)
SELECT market, sum(w) AS weighted_degree, count(DISTINCT other) AS connected_markets FROM b GROUP BY market"""
