"""Every query that has reference SQL returns the same rows as the SQL run
by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from dimforge.plans import operator_queries, queries
from dimforge.plans.oracles import SAME_AS, oracle_queries
from dimforge.streaming import jobs

from tests import compare

ORACLES = oracle_queries()
MODULES = (operator_queries, queries, jobs)


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return query_function(SAME_AS[name]) if name in SAME_AS else None


@pytest.fixture(scope="module")
def duck(tables_root):
    return compare.duck(f"{tables_root}/sf0.001")


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, duck, tables_root, name):
    fn = query_function(name)
    if fn is None:
        pytest.skip(f"{name} prepares its own input outside the library")
    df = fn(spark, f"{tables_root}/sf0.001")
    assert compare.diff(df, duck, ORACLES[name]) is None
