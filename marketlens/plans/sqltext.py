"""Shared fragments for the SQL statements (DuckDB dialect) that restate query results.

They are written independently of the Spark code: plain SQL over the landed tables, used by the
tests as a second opinion.
"""

from __future__ import annotations

import datetime as dt

from marketlens.functions.cleaning import WHITESPACE

WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def text(c: str) -> str:
    return (f"CASE WHEN trim({c}, {WS}) IN ('', 'nan', 'None') THEN NULL "
            f"ELSE trim({c}, {WS}) END")


def number(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}, {WS}), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST(trim({c}, {WS}) AS DOUBLE) END")


def mixed_date(c: str) -> str:
    t = f"trim({c}, {WS})"
    return f"""CASE
      WHEN regexp_matches({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})([^0-9]|$)')
        THEN CAST(try_strptime(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)
      WHEN regexp_matches({t}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE)
      WHEN regexp_matches({t}, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$') THEN CAST(try_strptime({t}, '%d.%m.%Y') AS DATE)
      WHEN regexp_matches({t}, '^[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}$') THEN CAST(try_strptime({t}, '%d %b %Y') AS DATE)
    END"""


CANONICAL = f"""canonical AS (
  SELECT batch_id, line_no, landed_at,
    {text('state')} AS state, {text('district')} AS district, {text('market')} AS market,
    {text('commodity')} AS commodity, {text('variety')} AS variety, {text('grade')} AS grade,
    {mixed_date('arrival_date')} AS arrival_date,
    {number('min_price')} AS min_price, {number('max_price')} AS max_price,
    {number('modal_price')} AS modal_price,
    CASE WHEN isfinite(arrivals_tonnes) THEN arrivals_tonnes END AS arrival_quantity
  FROM price_records
)"""


def flagged(today: dt.date | None = None) -> str:
    return f"""flagged AS (
  SELECT *,
    (state IS NULL OR district IS NULL OR market IS NULL OR commodity IS NULL OR variety IS NULL
       OR arrival_date IS NULL OR modal_price IS NULL) AS r_missing,
    (coalesce(min_price <= 0, false) OR coalesce(max_price <= 0, false)
       OR coalesce(modal_price <= 0, false)) AS r_nonpos,
    NOT coalesce(min_price <= modal_price AND modal_price <= max_price, false) AS r_order,
    coalesce(arrival_date > DATE '{(today or dt.date.today()).isoformat()}', false) AS r_future
  FROM canonical
)"""


def accepted(today: dt.date | None = None) -> str:
    """CTE chain ending in ``accepted``: validated, deduplicated observations."""
    return f"""{CANONICAL},
{flagged(today)},
accepted AS (
  SELECT state, district, market, commodity, variety, grade, arrival_date, min_price, max_price,
         modal_price, arrival_quantity, batch_id, line_no, landed_at
  FROM flagged
  WHERE NOT (r_missing OR r_nonpos OR r_order OR r_future)
  QUALIFY row_number() OVER (PARTITION BY state, district, market, commodity, variety, arrival_date
                             ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1
)"""
