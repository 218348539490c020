"""Test each built-in query against its reference SQL, where one is defined."""

import inspect

import pytest

from tests.compare import assert_matches_sql
from tillstream.plans import all_queries

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, shop):
    data_dir = request.getfixturevalue(shop)
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
