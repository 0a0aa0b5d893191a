"""Comparing API prices with landed lines."""

from __future__ import annotations

from marketlens.plans import ingestion


def test_fields_of_an_api_record_are_named_once(spark, sf001, capsys):
    ingestion.reconcile_price_sources(spark, sf001).explain()
    assert capsys.readouterr().out.count("map_entries") == 1
