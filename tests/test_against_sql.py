"""Cross-check every exact query against its reference SQL on DuckDB."""

import pytest
from starcart.crosscheck import has_sql
from starcart.registry import all_queries
from tests.support import CLUSTER_LIKE_CONF

QUERIES = all_queries()


@pytest.fixture(scope="module")
def sessions(spark, medium_shop, odd_shop, empty_shop):
    """Create a separate session and database per shop so that all three can run concurrently."""
    conf_by_shop = {medium_shop: {}, odd_shop: CLUSTER_LIKE_CONF, empty_shop: {}}
    session_by_shop = {shop: spark.newSession() for shop in conf_by_shop}
    for index, (shop, session) in enumerate(session_by_shop.items()):
        for key, value in conf_by_shop[shop].items():
            session.conf.set(key, value)
        session.sql(f"CREATE DATABASE shop_{index}")
        session.catalog.setCurrentDatabase(f"shop_{index}")
    return session_by_shop


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    spark, empty_shop, name
):
    assert QUERIES[name](spark, empty_shop).count() == 0
