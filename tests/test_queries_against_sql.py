"""Test that every query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from linkgauge import queries
from tests.compare import assert_matches_sql


def discover_sql_queries():
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"{queries.__name__}.{module}")
            for module in (name, f"{name}_sql")
        )
        for attr_name, statement in vars(sql_module).items():
            query = getattr(query_module, attr_name.lower(), None)
            if attr_name.isupper() and callable(query):
                yield query, statement


SQL_QUERIES = dict(discover_sql_queries())


@pytest.fixture(scope="module")
def results(run_together):
    return run_together(SQL_QUERIES)


@pytest.mark.parametrize("query", SQL_QUERIES)
def test_query_matches_reference_sql(results, database, query):
    assert_matches_sql(results[query].result(), database, SQL_QUERIES[query])
