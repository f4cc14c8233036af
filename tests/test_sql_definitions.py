"""Test that every query with a SQL definition returns the same result as that SQL."""

import pytest

from rxfield import catalog
from tests.support import assert_same_table, reference_table


@pytest.mark.parametrize(
    "name", [name for name in catalog.get_all_queries() if catalog.has_sql(name)]
)
def test_query_matches_sql_definition(run_of, data_dir, name):
    assert_same_table(run_of(name, data_dir).result, reference_table(name, data_dir))
