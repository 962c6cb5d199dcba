"""Check that every query with a reference SQL statement returns the same result as that statement."""

import pytest

from powermarket.queries.registry import all_queries
from tests.support.compare import assert_same_table, run_sql
from tests.support.statements import get_sql_by_query

STATEMENTS = get_sql_by_query()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_table(
        all_queries()[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
    )
