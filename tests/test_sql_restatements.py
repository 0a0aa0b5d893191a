"""Every query that has an SQL restatement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.frames import assert_same_rows

MODULES = ("observations", "reports", "features", "monitoring", "drift", "decisions", "analysis", "network",
           "ingestion", "models")


def _pairs():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(f"marketlens.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append(pytest.param(mod, attr[:-4].lower(), attr, id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("module,func,sql", _pairs())
def test_query_matches_sql(spark, duck, sf001, module, func, sql):
    result = getattr(module, func)(spark, sf001).toPandas()
    expected = duck.execute(getattr(module, sql)).df()
    assert_same_rows(result, expected)
