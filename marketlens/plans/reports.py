"""Reports over accepted observations: coverage, readiness, audits and market summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import reports
from marketlens.plans.observations import validate_observations
from marketlens.plans.sqltext import accepted

_ACC = accepted()


def series_coverage(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """History length per market and commodity, and whether it supports lagged training."""
    return reports.series_coverage(validate_observations(spark, data_dir, today))


def readiness_gate(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Whether accepted observations suffice to train, with reasons when not."""
    acc = validate_observations(spark, data_dir, today)
    return reports.readiness(acc, reports.series_coverage(acc))


def data_audit(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Size, missing values and distinct values of every canonical column."""
    return reports.column_audit(validate_observations(spark, data_dir, today))


def price_describe(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Counts, moments and exact quartiles of the three price columns."""
    return reports.describe_prices(validate_observations(spark, data_dir, today))


def latest_prices(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Current-price board: the latest observation of each series."""
    return reports.latest_per_series(validate_observations(spark, data_dir, today))


def sql_rolling_mean(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Seven-observation rolling mean of modal price per market and commodity."""
    return reports.rolling_mean_by_market(validate_observations(spark, data_dir, today), 7)


def price_long_form(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Observations reshaped to one row per price kind, for plotting."""
    return reports.price_long_form(validate_observations(spark, data_dir, today))


def monthly_summary(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Monthly count and modal-price level per market and commodity."""
    return reports.monthly_summary(validate_observations(spark, data_dir, today))


def widest_spread(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Markets with the widest average max-min price gap, among those with 30+ observations."""
    return reports.widest_spread(validate_observations(spark, data_dir, today))


def market_table_top20(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """The twenty markets with the most observations and their rounded mean modal price."""
    return reports.market_table_top(validate_observations(spark, data_dir, today), 20)


def market_coverage(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Observation count, date range and median modal price per market."""
    return reports.market_coverage(validate_observations(spark, data_dir, today))


def market_profiles(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Price level, volatility, size and arrivals per market, the input to segmentation."""
    return reports.market_profiles(validate_observations(spark, data_dir, today))


def price_series_gaps(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Reporting gaps per series: longest silence and share of days reported."""
    return reports.series_gaps(validate_observations(spark, data_dir, today))


def approx_commodity_medians(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Approximate monthly median modal price per commodity, within a 1 % rank band."""
    return reports.approx_monthly_medians(validate_observations(spark, data_dir, today))


SERIES_COVERAGE_SQL = f"""WITH {_ACC}
SELECT state, district, market, commodity, count(*) AS rows, count(DISTINCT arrival_date) AS unique_dates,
       min(arrival_date) AS first_date, max(arrival_date) AS last_date,
       count(DISTINCT arrival_date) >= 90 AS eligible
FROM accepted GROUP BY ALL"""

READINESS_GATE_SQL = f"""WITH {_ACC},
cov AS (SELECT count(DISTINCT arrival_date) >= 90 AS eligible FROM accepted
        GROUP BY state, district, market, commodity),
o AS (SELECT count(*) AS rows, count(DISTINCT arrival_date) AS unique_dates, count(DISTINCT market) AS markets,
             min(arrival_date) AS first_date, max(arrival_date) AS last_date FROM accepted),
e AS (SELECT count(*) FILTER (WHERE eligible) AS eligible_series FROM cov)
SELECT rows, unique_dates, markets, first_date, last_date, eligible_series,
       unique_dates >= 90 AND eligible_series >= 2 AS ready,
       list_filter([
         CASE WHEN unique_dates < 90
              THEN format('dataset has {{}} distinct dates; at least 90 are needed', unique_dates) END,
         CASE WHEN eligible_series < 2
              THEN format('{{}} series have at least 90 dates; at least 2 are needed', eligible_series) END],
         lambda x: x IS NOT NULL) AS reasons
FROM o, e"""

DATA_AUDIT_SQL = f"""WITH {_ACC}
SELECT column_name, rows, missing, missing / rows AS missing_share, distinct_values FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS missing, "
    f"count(DISTINCT {c}) AS distinct_values FROM accepted"
    for c in reports.AUDIT_COLUMNS) + ")"

PRICE_DESCRIBE_SQL = f"""WITH {_ACC}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM accepted"
    for c in ("min_price", "max_price", "modal_price"))

LATEST_PRICES_SQL = f"""WITH {_ACC}
SELECT state, district, market, commodity, variety, grade, arrival_date, min_price, max_price,
       modal_price, arrival_quantity
FROM accepted
QUALIFY row_number() OVER (PARTITION BY state, district, market, commodity, variety
                           ORDER BY arrival_date DESC) = 1"""

SQL_ROLLING_MEAN_SQL = f"""WITH {_ACC}
SELECT state, district, market, commodity, variety, arrival_date, modal_price,
       avg(modal_price) OVER (PARTITION BY market, commodity
                              ORDER BY arrival_date, state, district, variety
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7_observations
FROM accepted"""

PRICE_LONG_FORM_SQL = f"""WITH {_ACC}
SELECT state, district, market, commodity, variety, arrival_date, price_kind, price FROM (
  SELECT *, 'min_price' AS price_kind, min_price AS price FROM accepted
  UNION ALL SELECT *, 'modal_price', modal_price FROM accepted
  UNION ALL SELECT *, 'max_price', max_price FROM accepted)"""

MONTHLY_SUMMARY_SQL = f"""WITH {_ACC}
SELECT market, commodity, strftime(arrival_date, '%Y-%m') AS month, count(*) AS observations,
       avg(modal_price) AS mean_modal_price, min(modal_price) AS minimum_modal_price,
       max(modal_price) AS maximum_modal_price
FROM accepted GROUP BY ALL"""

WIDEST_SPREAD_SQL = f"""WITH {_ACC}
SELECT state, market, avg(max_price - min_price) AS average_price_spread, count(*) AS observations
FROM accepted GROUP BY ALL HAVING count(*) >= 30"""

MARKET_TABLE_TOP20_SQL = f"""WITH {_ACC}
SELECT state, market, count(*) AS rows, round(avg(modal_price), 2) AS mean_price
FROM accepted GROUP BY ALL
ORDER BY rows DESC, state NULLS FIRST, market NULLS FIRST LIMIT 20"""

MARKET_COVERAGE_SQL = f"""WITH {_ACC}
SELECT state, market, count(*) AS rows, min(arrival_date) AS first_date, max(arrival_date) AS last_date,
       quantile_cont(modal_price, 0.5) AS median_price
FROM accepted GROUP BY ALL"""

MARKET_PROFILES_SQL = f"""WITH {_ACC},
r AS (SELECT state, market, modal_price, arrival_quantity,
             modal_price / lag(modal_price) OVER (PARTITION BY market
               ORDER BY arrival_date, district, commodity, variety, state) - 1 AS daily_return
      FROM accepted)
SELECT * FROM (
  SELECT state, market, avg(modal_price) AS mean_price, stddev_samp(daily_return) AS price_volatility,
         count(*) AS observation_count, avg(arrival_quantity) AS mean_arrivals
  FROM r GROUP BY ALL)
WHERE mean_price IS NOT NULL AND price_volatility IS NOT NULL AND mean_arrivals IS NOT NULL"""

PRICE_SERIES_GAPS_SQL = f"""WITH {_ACC},
g AS (SELECT *, arrival_date - lag(arrival_date) OVER (PARTITION BY state, district, market, commodity, variety
                                                      ORDER BY arrival_date) AS gap FROM accepted)
SELECT state, district, market, commodity, variety, count(*) AS rows, min(arrival_date) AS first_date,
       max(arrival_date) AS last_date, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days,
       count(*) / (max(arrival_date) - min(arrival_date) + 1) AS reported_share
FROM g GROUP BY ALL"""
