"""Test helpers for building small raw tables and comparing results."""

import itertools
import math
from collections import namedtuple
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcart.crosscheck import sql_for
from starcart.sources.folders import Location
from starcart.sources.raw import RAW_TABLES

NOON = datetime(2026, 6, 20, 12)

Shuffle = namedtuple("Shuffle", "columns rows partitions")

# Disable partition coalescing and automatic broadcast joins to mimic plans for large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(**offset):
    """Return a timestamp offset from the arbitrary reference time ``NOON``."""
    return NOON + timedelta(**offset)


def line(product, quantity=1, price=10.0, discount=0.0):
    return {
        "id": product,
        "quantity": quantity,
        "price": price,
        "discountPercentage": discount,
    }


def cart(cart_id, user, *lines, **fields):
    return {"id": cart_id, "userId": user, "products": list(lines), **fields}


def event(event_id, cart_id, action, *lines, user=1, ordered=NOON, received=NOON):
    return {
        **cart(cart_id, user, *lines),
        "event_id": event_id,
        "action": action,
        "orderedAt": ordered,
        "receivedAt": received,
    }


def response(response_id, endpoint, page_id, body, status=200):
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "page_id": page_id,
        "fetchedAt": NOON,
        "status": status,
        "body": body,
    }


def make_arrow_table(name, records):
    """Build an Arrow table with the schema of raw table ``name``. Missing fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(RAW_TABLES[name]))


def make_raw_df(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), RAW_TABLES[name])


def make_df(spark, schema_ddl, records):
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def write_shop(data_dir, **tables):
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def rows(table, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return _to_tuples((table.select(*columns) if columns else table).toArrow())


def sorted_rows(table, *columns):
    return sorted(rows(table, *columns), key=_sort_key)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    return sorted(_to_tuples(run_sql(data_dir, sql)), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance well below one cent."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(table, query_name, data_dir):
    """Assert that a DataFrame's columns, types and rows match the reference SQL query."""
    actual = table.toArrow()
    expected = run_sql(data_dir, sql_for(query_name))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def final_plan(table):
    """Execute the query and return its final physical plan."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffles(table):
    """Execute the query and return each shuffle's ``columns``, ``rows`` and ``partitions``."""

    def get_children(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(i) for i in range(node.children().size())]

    table.collect()
    exchanges = []
    stack = [table._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += get_children(node)
        if node.nodeName() == "Exchange":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            exchanges.append(
                Shuffle(set(node.schema().fieldNames()), n_rows, node.numPartitions())
            )
    return exchanges


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a crash."""


def stop(*_):
    raise Stopped


@contextmanager
def stopping_at_commit(number, after=False):
    """Simulate a crash just before (or ``after``) publishing table commit ``number`` (1-based)."""
    publish = Location.create_json
    commit_counter = itertools.count(1)

    def publish_or_fail(location, content):
        should_fail = "/versions/" in location.path and next(commit_counter) == number
        if after or not should_fail:
            publish(location, content)
        if should_fail:
            raise Stopped

    with patch.object(Location, "create_json", publish_or_fail):
        yield


def _column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    def value_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 4))
        return (1, value)

    return tuple(map(value_key, row))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
