"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

import inspect

import pytest

from postlake.queries import named_queries
from tests.support import assert_matches_sql, get_final_plan

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in named_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, statement, data_dir)
    plan = get_final_plan(result_df)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
