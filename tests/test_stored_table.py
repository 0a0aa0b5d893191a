"""The stored observation table: replaced in one step, and laid out so that queries skip files."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from marketlens.plans.ingestion import STORED_COLUMNS, write_observation_table

DAY = dt.date(2024, 1, 1)


def observations(spark, markets: int, days: int, price: float = 5.0):
    rows = [("s", "d", f"m{m:02}", commodity, "v", "g", DAY + dt.timedelta(days=d), price, price, price, None)
            for m in range(markets) for d in range(days) for commodity in ("onion", "007")]
    fields = "state string, district string, market string, commodity string, variety string, grade string, " \
             "arrival_date date, min_price double, max_price double, modal_price double, arrival_quantity double"
    return spark.createDataFrame(rows, fields)


def test_new_version_takes_the_name_and_old_files_stay(spark, tmp_path):
    first = write_observation_table(observations(spark, 3, 4), "stored_twice", str(tmp_path))
    assert first.columns == list(STORED_COLUMNS) and first.count() == 24
    files = set(tmp_path.rglob("*.parquet"))
    write_observation_table(observations(spark, 2, 4, 7.0), "stored_twice", str(tmp_path))
    found = spark.sql("SELECT commodity, count(*) n, min(modal_price) p FROM stored_twice GROUP BY 1 ORDER BY 1").collect()
    assert [tuple(r) for r in found] == [("007", 8, 7.0), ("onion", 8, 7.0)]
    assert files < set(tmp_path.rglob("*.parquet"))


def test_a_market_lies_in_few_files(spark, tmp_path):
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        write_observation_table(observations(spark, 32, 40), "stored_by_market", str(tmp_path))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    spans = []
    for file in tmp_path.rglob("*.parquet"):
        footer = pq.ParquetFile(file).metadata
        at = footer.schema.names.index("market")
        spans += [(s.min, s.max) for s in (footer.row_group(g).column(at).statistics for g in range(footer.num_row_groups))]
    assert len(spans) >= 16
    assert all(sum(low <= f"m{m:02}" <= high for low, high in spans) <= 4 for m in range(32))
