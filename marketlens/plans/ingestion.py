"""Ingestion jobs for the non-price feeds, the stored observation table and weather joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import enrich, features, quality
from marketlens.operators.frames import materialize
from marketlens.operators.satellite import field_summary
from marketlens.plans.analysis import FIELD_INDEX_SUMMARY_SQL
from marketlens.plans.features import FEATURES_CTE
from marketlens.plans.observations import validate_observations
from marketlens.plans.sqltext import WS, accepted, mixed_date, number, text
from marketlens.sources import bulletins, feed_pages, files, weather
from marketlens.sources.prices import KEY
from marketlens.session import fresh_folder, output_dir
from marketlens.sources.tables import read_table

WEATHER_OUT = ("temp_max_c", "temp_min_c", "precipitation_mm", "rainfall_mm", "wind_speed_max_kmh")


def ingest_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical price rows from landed API pages, latest usable fetch of each page."""
    return feed_pages.page_records(read_table(spark, data_dir, "feed_pages"))


def feed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness audit per API resource: records received, reported total, rejected pages."""
    return feed_pages.page_audit(read_table(spark, data_dir, "feed_pages"))


def ingest_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per market and day from landed payloads."""
    return weather.daily_weather(read_table(spark, data_dir, "weather_payloads"))


def weather_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.payload_audit(read_table(spark, data_dir, "weather_payloads"))


def ingest_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulletins with parsed publication dates and stripped text."""
    return bulletins.read_bulletins(read_table(spark, data_dir, "bulletins"))


def snapshot_manifest(spark: SparkSession, data_dir: str, source_name: str = "yard uploads",
                      license_name: str = "internal use", is_synthetic: bool = False) -> DataFrame:
    """Size and SHA-256 of every landed produce photo."""
    return files.snapshot_manifest(read_table(spark, data_dir, "grade_images"), source_name, license_name,
                                   is_synthetic)


def write_snapshot_manifest(spark: SparkSession, data_dir: str, snapshot_dir: str, **params) -> str:
    """Write the manifest as JSON lines beside the snapshot, in a new run folder; returns the path."""
    path = fresh_folder(f"{snapshot_dir}/manifest")
    snapshot_manifest(spark, data_dir, **params).write.json(path)
    return path


STORED_COLUMNS = ("state", "district", "market", "commodity", "variety", "grade", "arrival_date", "arrival_day",
                  "min_price", "max_price", "modal_price", "arrival_quantity")


def write_observation_table(accepted_rows: DataFrame, table: str = "observations",
                            path: str | None = None) -> DataFrame:
    """Replace the queryable observation table (partitioned by commodity) and read it back.

    Each run writes a new version under ``path`` (default: under the warehouse), and the name ``table``
    is a view that moves to it in one step: queries see the old version or the new one, never none,
    and no earlier files are deleted. Rows are ordered by commodity, market and date across the files,
    so a query for one market skips nearly all others by their statistics, and a large market spreads
    over many files.
    """
    spark = accepted_rows.sparkSession
    path = fresh_folder(path or output_dir(spark, "tables", table))
    out = accepted_rows.withColumn("arrival_day", F.date_format("arrival_date", "yyyy-MM-dd")).select(*STORED_COLUMNS)
    order = ("commodity", "market", "arrival_date")
    (out.repartitionByRange(*order, "district", "variety").sortWithinPartitions(*order)
     .write.partitionBy("commodity").parquet(path))
    version = f"{table}_{path.rsplit('run-', 1)[1].replace('-', '_').lower()}"
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in out.schema)
    spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet PARTITIONED BY (commodity) LOCATION '{path}'")
    spark.catalog.recoverPartitions(version)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(STORED_COLUMNS)} FROM {version}")
    return spark.table(table)


def store_observations(spark: SparkSession, data_dir: str, today: dt.date | None = None,
                       table: str = "observations") -> DataFrame:
    """Write accepted observations to the SQL-queryable table, replacing it, and read it back."""
    return write_observation_table(validate_observations(spark, data_dir, today), table)


def join_market_weather(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Each accepted observation with its market's weather on the same day."""
    acc = validate_observations(spark, data_dir, today).select(*KEY, "modal_price")
    out = enrich.with_market_weather(acc, read_table(spark, data_dir, "market_sites"),
                                     ingest_weather_payloads(spark, data_dir))
    return out.select(*KEY, "modal_price", *WEATHER_OUT)


def weather_enriched_features(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """The supervised feature table with same-day market weather as optional inputs."""
    table = features.build_supervised(validate_observations(spark, data_dir, today))
    table = table.select(*KEY, "current_modal_price", "target_modal_price", "target_price_shock")
    out = enrich.with_market_weather(table, read_table(spark, data_dir, "market_sites"),
                                     ingest_weather_payloads(spark, data_dir))
    return out.select(*KEY, "current_modal_price", "target_modal_price", "target_price_shock", *WEATHER_OUT)


def join_station_weather(spark: SparkSession, data_dir: str, station=None, market: str | None = None,
                         today: dt.date | None = None) -> DataFrame:
    """Accepted observations (of one market when given) with one station's weather by date alone;
    the default station is the smallest ``market_id`` that has weather."""
    daily = materialize(ingest_weather_payloads(spark, data_dir))
    if station is None:
        station = daily.agg(F.min("market_id")).first()[0]
    acc = validate_observations(spark, data_dir, today).select(*KEY, "modal_price")
    if market is not None:
        acc = acc.where(F.col("market") == market)
    return enrich.with_station_weather(acc, daily, station).select(*KEY, "modal_price", *WEATHER_OUT, "latitude", "longitude")


def vegetation_enriched_features(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """The supervised feature table with the newest crop health around each market known on the day."""
    table = features.build_supervised(validate_observations(spark, data_dir, today))
    scenes = field_summary(read_table(spark, data_dir, "field_scenes").withColumn("scene_date", F.to_date("acquired_on")),
                           keep=("market_id", "scene_date"))
    return enrich.with_crop_health(table.select(*KEY, "current_modal_price", "target_modal_price", "target_price_shock"),
                                   read_table(spark, data_dir, "market_sites"), scenes)


def reconcile_price_sources(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Prices of the paged API next to those of the landed lines, one row per observation key found
    in either. Both sides pass the same quality rules; of several API records with one key the one
    fetched last counts."""
    fetch = ("fetched_at", "page_id")
    pages = feed_pages.latest_usable(feed_pages.parse_pages(read_table(spark, data_dir, "feed_pages")))
    records = quality.with_rule_flags(feed_pages.canonical_records(pages, extra=fetch), today)
    # Failed records are told apart in the groups: a filter before them would parse every record many times.
    order = F.when(~F.col("_failed"), F.struct(*fetch, "record_index"))
    feed = (records.groupBy(*KEY).agg(F.max_by("modal_price", order).alias("feed_modal_price"), F.bool_and("_failed").alias("_failed"))
            .where("not _failed").drop("_failed"))
    lines = validate_observations(spark, data_dir, today).select(*KEY, F.col("modal_price").alias("line_modal_price"))
    source = F.when(F.col("line_modal_price").isNull(), "feed").when(F.col("feed_modal_price").isNull(), "lines").otherwise("both")
    return feed.join(lines, list(KEY), "full").select(
        *KEY, source.alias("source"), "feed_modal_price", "line_modal_price",
        (F.col("feed_modal_price") - F.col("line_modal_price")).alias("price_difference"))


def _canon_key(k: str) -> str:
    base = f"trim(regexp_replace(lower({k}), '[^a-z0-9]+', '_', 'g'), '_')"
    return (f"CASE {base} WHEN 'market_name' THEN 'market' WHEN 'minimum_price' THEN 'min_price' "
            f"WHEN 'maximum_price' THEN 'max_price' WHEN 'date' THEN 'arrival_date' "
            f"WHEN 'model_price' THEN 'modal_price' ELSE {base} END")


INGEST_FEED_PAGES_SQL = f"""WITH pg AS (
  SELECT *, try(json(body)) AS j FROM feed_pages),
ok AS (SELECT * FROM pg WHERE http_status = 200 AND j IS NOT NULL AND json_type(j, '$.records') = 'ARRAY'),
best AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY resource_id, request_offset
                                                     ORDER BY fetched_at DESC, page_id DESC) = 1),
rec AS (SELECT resource_id, request_offset, CAST(i - 1 AS INTEGER) AS record_index,
               json_extract(j, '$.records[' || (i - 1) || ']') AS r
        FROM best, range(1, CAST(json_array_length(j, '$.records') AS BIGINT) + 1) t(i)),
kv AS (SELECT resource_id, request_offset, record_index, {_canon_key('k')} AS ck,
              CASE WHEN json_type(r, '$."' || k || '"') = 'NULL' THEN NULL
                   ELSE json_extract_string(r, '$."' || k || '"') END AS v
       FROM (SELECT *, unnest(json_keys(r)) AS k FROM rec)),
f AS (SELECT resource_id, request_offset, record_index,
             first(v ORDER BY 1) FILTER (WHERE ck = 'state') AS state,
             first(v) FILTER (WHERE ck = 'district') AS district, first(v) FILTER (WHERE ck = 'market') AS market,
             first(v) FILTER (WHERE ck = 'commodity') AS commodity, first(v) FILTER (WHERE ck = 'variety') AS variety,
             first(v) FILTER (WHERE ck = 'grade') AS grade, first(v) FILTER (WHERE ck = 'arrival_date') AS arrival_date,
             first(v) FILTER (WHERE ck = 'min_price') AS min_price, first(v) FILTER (WHERE ck = 'max_price') AS max_price,
             first(v) FILTER (WHERE ck = 'modal_price') AS modal_price
      FROM kv GROUP BY ALL)
SELECT rec.resource_id, rec.request_offset, rec.record_index,
       {text('state')} AS state, {text('district')} AS district, {text('market')} AS market,
       {text('commodity')} AS commodity, {text('variety')} AS variety, {text('grade')} AS grade,
       {mixed_date('arrival_date')} AS arrival_date,
       {number('min_price')} AS min_price, {number('max_price')} AS max_price, {number('modal_price')} AS modal_price
FROM rec LEFT JOIN f USING (resource_id, request_offset, record_index)"""

INGEST_WEATHER_PAYLOADS_SQL = """WITH p AS (SELECT *, try(json(body)) AS j FROM weather_payloads),
u AS (SELECT * FROM p WHERE j IS NOT NULL AND json_type(j, '$.daily.time') = 'ARRAY'),
d AS (SELECT payload_id, market_id, requested_at, i,
             json_extract_string(j, '$.daily.time[' || i || ']') AS t,
             TRY_CAST(json_extract(j, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max_c,
             TRY_CAST(json_extract(j, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temp_min_c,
             TRY_CAST(json_extract(j, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_mm,
             TRY_CAST(json_extract(j, '$.daily.rain_sum[' || i || ']') AS DOUBLE) AS rainfall_mm,
             TRY_CAST(json_extract(j, '$.daily.wind_speed_10m_max[' || i || ']') AS DOUBLE) AS wind_speed_max_kmh,
             TRY_CAST(json_extract(j, '$.latitude') AS DOUBLE) AS latitude,
             TRY_CAST(json_extract(j, '$.longitude') AS DOUBLE) AS longitude
      FROM u, range(0, CAST(json_array_length(j, '$.daily.time') AS BIGINT)) t(i)),
v AS (SELECT *, CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS arrival_date FROM d)
SELECT market_id, arrival_date, temp_max_c, temp_min_c, precipitation_mm, rainfall_mm, wind_speed_max_kmh,
       latitude, longitude, payload_id
FROM v WHERE arrival_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, arrival_date ORDER BY requested_at DESC, payload_id DESC) = 1"""

INGEST_BULLETINS_SQL = f"""WITH b AS (
  SELECT bulletin_id, source, language, CAST(risk_label AS INTEGER) AS risk_label, trim(text, {WS}) AS text,
         CASE WHEN regexp_matches(trim(published_date, {WS}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$')
              THEN CAST(try_strptime(left(trim(published_date, {WS}), 10), '%Y-%m-%d') AS DATE) END AS published_date
  FROM bulletins)
SELECT bulletin_id, published_date, source, language, text, risk_label FROM b
WHERE published_date IS NOT NULL AND text IS NOT NULL"""

SNAPSHOT_MANIFEST_SQL = """SELECT image_id, file_name, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       sha256(content) AS sha256, captured_at AS retrieved_at, 'yard uploads' AS source_name,
       'internal use' AS license_name, false AS is_synthetic
FROM grade_images"""

STORE_OBSERVATIONS_SQL = f"""WITH {accepted()}
SELECT state, district, market, commodity, variety, grade, arrival_date, strftime(arrival_date, '%Y-%m-%d') AS arrival_day,
       min_price, max_price, modal_price, arrival_quantity FROM accepted"""

_WEATHER_CTE = INGEST_WEATHER_PAYLOADS_SQL.replace("WITH p AS", "p AS").replace(
    "\nSELECT market_id, arrival_date, temp_max_c", "\n, w AS (SELECT market_id, arrival_date, temp_max_c", 1) + ")"

JOIN_MARKET_WEATHER_SQL = f"""WITH {accepted()}, {_WEATHER_CTE}
SELECT a.state, a.district, a.market, a.commodity, a.variety, a.arrival_date, a.modal_price,
       w.temp_max_c, w.temp_min_c, w.precipitation_mm, w.rainfall_mm, w.wind_speed_max_kmh
FROM accepted a LEFT JOIN market_sites s ON a.state = s.state AND a.district = s.district AND a.market = s.market
LEFT JOIN w ON w.market_id = s.market_id AND w.arrival_date = a.arrival_date"""

WEATHER_ENRICHED_FEATURES_SQL = f"""WITH {FEATURES_CTE}, {_WEATHER_CTE}
SELECT a.state, a.district, a.market, a.commodity, a.variety, a.arrival_date, a.current_modal_price,
       a.target_modal_price, a.target_price_shock,
       w.temp_max_c, w.temp_min_c, w.precipitation_mm, w.rainfall_mm, w.wind_speed_max_kmh
FROM ft a LEFT JOIN market_sites s ON a.state = s.state AND a.district = s.district AND a.market = s.market
LEFT JOIN w ON w.market_id = s.market_id AND w.arrival_date = a.arrival_date"""


JOIN_STATION_WEATHER_SQL = f"""WITH {accepted()}, {_WEATHER_CTE}
SELECT a.state, a.district, a.market, a.commodity, a.variety, a.arrival_date, a.modal_price,
       w.temp_max_c, w.temp_min_c, w.precipitation_mm, w.rainfall_mm, w.wind_speed_max_kmh, w.latitude, w.longitude
FROM accepted a LEFT JOIN w ON w.arrival_date = a.arrival_date AND w.market_id = (SELECT min(market_id) FROM w)"""

VEGETATION_ENRICHED_FEATURES_SQL = f"""WITH {FEATURES_CTE},
si AS (SELECT state, district, market, min(market_id) AS market_id FROM market_sites GROUP BY ALL),
sc AS (SELECT s.market_id, CAST(s.acquired_on AS DATE) AS scene_date, CAST(count(*) AS INTEGER) AS scenes,
              avg(i.mean) AS ndvi_mean, avg(i.healthy_fraction) AS ndvi_healthy_fraction
       FROM ({FIELD_INDEX_SUMMARY_SQL}) i JOIN field_scenes s USING (scene_id) GROUP BY ALL),
a AS (SELECT ft.*, si.market_id FROM ft LEFT JOIN si USING (state, district, market))
SELECT a.state, a.district, a.market, a.commodity, a.variety, a.arrival_date, a.current_modal_price,
       a.target_modal_price, a.target_price_shock, sc.scene_date,
       CAST(a.arrival_date - sc.scene_date AS INTEGER) AS scene_age_days, coalesce(sc.scenes, 0) AS scenes,
       sc.ndvi_mean, sc.ndvi_healthy_fraction
FROM a ASOF LEFT JOIN sc ON a.market_id = sc.market_id AND a.arrival_date >= sc.scene_date"""

RECONCILE_PRICE_SOURCES_SQL = f"""WITH {accepted()},
pages AS (SELECT resource_id, request_offset, fetched_at, page_id FROM feed_pages
          WHERE http_status = 200 AND json_type(try(json(body)), '$.records') = 'ARRAY'
          QUALIFY row_number() OVER (PARTITION BY resource_id, request_offset ORDER BY fetched_at DESC, page_id DESC) = 1),
feed AS (SELECT * FROM ({INGEST_FEED_PAGES_SQL}) JOIN pages USING (resource_id, request_offset)
         WHERE state IS NOT NULL AND district IS NOT NULL AND market IS NOT NULL AND commodity IS NOT NULL
           AND variety IS NOT NULL AND arrival_date <= current_date AND 0 < min_price
           AND min_price <= modal_price AND modal_price <= max_price
         QUALIFY row_number() OVER (PARTITION BY state, district, market, commodity, variety, arrival_date
                                    ORDER BY fetched_at DESC, page_id DESC, record_index DESC) = 1)
SELECT state, district, market, commodity, variety, arrival_date,
       CASE WHEN a.modal_price IS NULL THEN 'feed' WHEN f.modal_price IS NULL THEN 'lines' ELSE 'both' END AS source,
       f.modal_price AS feed_modal_price, a.modal_price AS line_modal_price,
       f.modal_price - a.modal_price AS price_difference
FROM feed f FULL JOIN accepted a USING (state, district, market, commodity, variety, arrival_date)"""


def write_feed_records(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Write canonical page records, the completeness audit per resource and the rejected pages
    into a new run folder under ``out``."""
    out = fresh_folder(out)
    paths = {"records": f"{out}/page_records", "audit": f"{out}/page_audit", "rejected": f"{out}/rejected_pages"}
    ingest_feed_pages(spark, data_dir).write.parquet(paths["records"])
    feed_page_audit(spark, data_dir).write.json(paths["audit"])
    feed_pages.rejected_pages(read_table(spark, data_dir, "feed_pages")).write.parquet(paths["rejected"])
    return paths


def write_daily_weather(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Write the daily weather table and the count of payloads without a daily series into a new
    run folder under ``out``."""
    out = fresh_folder(out)
    paths = {"weather": f"{out}/daily_weather", "audit": f"{out}/weather_audit"}
    ingest_weather_payloads(spark, data_dir).write.parquet(paths["weather"])
    weather_payload_audit(spark, data_dir).write.json(paths["audit"])
    return paths
