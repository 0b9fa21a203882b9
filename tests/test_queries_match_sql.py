"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from searchtide.queries import get_catalog, get_query_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_catalog().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    query = QUERIES_WITH_SQL[name]

    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, get_query_sql(query))

    # Jobs this small leave most cores idle, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample_dir, awkward_dir, empty_dir]))
