"""Each query with reference SQL returns the same rows as DuckDB over the same raw tables."""

import pytest

from armazem.plans import queries as Q
from armazem.plans.reference_sql import all_queries
from tests.compare import assert_same, duck

SQL = all_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = getattr(Q, name)(spark, path).collect()
    want = duck(path).execute(SQL[name]).fetchall()
    assert_same(got, want)
