"""Check named queries against their equivalent SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

import pytest

from footfall.plans.catalog import get_equivalent_sql, discover_queries
from tests.comparison import assert_matches_sql

WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    query = WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), get_equivalent_sql(query), data_dir)
