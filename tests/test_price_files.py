"""CSV price files with human column names."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from marketlens.sources.files import file_manifest
from marketlens.sources.price_files import canonicalise_headers, read_price_files, write_price_files

HEADER = "State,District,Mandi,Commodity,Variety,Arrival Date,Min Price (Rs./Quintal),Maximum Price,Modal_Price\n"


def test_folder_of_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "S,D, M ,Onion,Red,02/01/2024,90,130,100\nS,D,M,Onion,Red,soon,90,130,NR\n")
    (tmp_path / "b.csv").write_text(HEADER + "S,D,M,Red Onion,Red,2024-01-03,9,13,10\n")
    rows = read_price_files(spark, str(tmp_path)).orderBy("modal_price").collect()
    assert [r["modal_price"] for r in rows] == [None, 10.0, 100.0]
    assert rows[0]["arrival_date"] is None and rows[0]["min_price"] == 90.0
    assert rows[2]["market"] == "M" and rows[2]["arrival_date"] == dt.date(2024, 1, 2)
    assert rows[2]["grade"] is None and rows[2]["arrival_quantity"] is None
    assert read_price_files(spark, str(tmp_path), {"commodity": "Onion"}).count() == 2


def test_colliding_and_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="market"):
        canonicalise_headers(spark.createDataFrame([("a", "b")], ["Market Name", "mandi"]))
    (tmp_path / "a.csv").write_text("State,Market\nS,M\n")
    with pytest.raises(ValueError, match="arrival_date, commodity, district"):
        read_price_files(spark, str(tmp_path))


def test_files_of_different_layout_and_encoding(spark, tmp_path):
    names = ["State", "District", "Market Name", "Commodity", "Variety", "Arrival Date", "Minimum Price", "Maximum Price", "Modal Price"]
    row = ["S", 'D "north", old\r\npart', "Marché", "Onion", "Red", "02/01/2024", "90", "130", "100"]

    def text(order, extra="", value=""):
        quoted = ['"' + x.replace('"', '""') + '"' for x in row]
        return ",".join([names[i] for i in order]) + extra + "\n" + ",".join([quoted[i] for i in order]) + value + "\n"

    (tmp_path / "a.csv").write_bytes(text(range(9), ",Arrivals,Line No", ",1.5E3,7").encode())
    (tmp_path / "b.csv").write_bytes(text([8, 7, 6, 5, 4, 3, 2, 1, 0], ",Grade", ",FAQ").encode("utf-8-sig"))
    (tmp_path / "c d.csv").write_bytes(text([6, 8, 7, 0, 1, 2, 3, 4, 5]).encode("latin-1"))
    (tmp_path / "empty.csv").write_bytes(b"")
    rows = read_price_files(spark, str(tmp_path), also={"line_no": "int"}).collect()
    assert len(rows) == 3
    for r in rows:
        assert (r["min_price"], r["max_price"], r["modal_price"]) == (90.0, 130.0, 100.0)
        assert (r["district"], r["market"], r["arrival_date"]) == (row[1], "Marché", dt.date(2024, 1, 2))
    assert sorted((r["grade"] or "", r["arrival_quantity"] or 0, r["line_no"] or 0) for r in rows) == [("", 0, 0), ("", 1500.0, 7), ("FAQ", 0, 0)]
    assert spark.read.parquet(write_price_files(spark, str(tmp_path), str(tmp_path / "out"))).count() == 3


def test_manifest_of_a_folder(spark, tmp_path):
    contents = {"a.bin": b"", "b c.bin": b"x" * 5_000_000}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    found = {r["path"].rsplit("/", 1)[1]: (r["size_bytes"], r["sha256"]) for r in file_manifest(spark, str(tmp_path)).collect()}
    assert found == {name: (len(c), hashlib.sha256(c).hexdigest()) for name, c in contents.items()}
