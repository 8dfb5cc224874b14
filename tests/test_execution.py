"""Tests for physical execution: column pruning, join strategies, shuffles and skew handling."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcart.analytics.dashboard import sales_cube
from starcart.model import queries as model
from starcart.model.dating import DEFAULT_BACKFILL
from starcart.model.sales import wide_sales
from starcart.model.shop import Shop
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import running_sum, with_running_aggregates_per_key
from starcart.operators.top import top_n_per_group
from starcart.quality import queries as quality
from starcart.reports import queries as reports
from starcart.reports.standard import REPORT_ORDER
from starcart.sources.scratch import ScratchSpace
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    cart,
    final_plan,
    line,
    rows,
    settings,
    shuffles,
    write_shop,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """A DataFrame with key 1 in half its rows, and AQE thresholds low enough to detect the skew."""
    thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    key = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 999)
    with settings(spark, thresholds):
        yield spark.range(80_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("name", REPORT_ORDER)
def test_reports_avoid_python_udfs_and_non_equi_joins(spark, small_shop, name):
    plan = final_plan(getattr(reports, name)(spark, small_shop))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_reports_prune_unused_columns(spark, small_shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = final_plan(reports.avg_ticket_by_age_band(spark, small_shop))
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert (
        "struct<id:bigint,age:string>" in read_schemas
        and "total" not in "".join(read_schemas).lower()
    )


def test_fact_table_with_backfilled_dates_has_no_shuffle(spark, small_shop):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 128}):
        fact_df = Shop(spark, small_shop).star(DEFAULT_BACKFILL).fato_vendas
        assert "Exchange" not in final_plan(fact_df)


def test_lookup_join_between_aggregations_handles_skew(spark, skewed):
    lookup_df = spark.range(2_000).groupBy((F.col("id") % 999).alias("key")).count()

    def get_agg_plan(joined_df):
        return final_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        )

    assert "skew=true" not in get_agg_plan(skewed.join(lookup_df, "key"))
    assert "skew=true" in get_agg_plan(lookup_join(skewed, lookup_df, "key"))


def test_wide_table_shuffles_lines_once_and_handles_skew(spark, small_shop, skewed):
    shop = Shop(spark, small_shop)
    line_expr = (
        "named_struct('id', key, 'quantity', 1L, 'price', 1D, 'discountPercentage', 0D)"
    )
    carts_df = skewed.selectExpr(
        "id",
        "key AS userId",
        f"array({line_expr}) AS products",
        "current_date() AS data_pedido",
    )
    wide_df = wide_sales(carts_df, shop.products(), shop.customers())
    plan = final_plan(wide_df.agg(F.max(F.struct("pedido_id", "titulo", "cidade"))))
    assert plan.count("skew=true") == 2 and "Broadcast" not in plan
    assert plan.partition("Generate")[0].count("Exchange hashpartitioning") == 1


def test_wide_table_plan_has_no_sort(spark, hand_shop):
    plan = final_plan(model.build_star(spark, hand_shop))
    assert "Sort" not in plan and plan.count("LeftOuter, BuildRight") == 2


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_dated_wide_table_uses_shuffled_hash_joins_at_any_threshold(
    spark, hand_shop, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plan = final_plan(Shop(spark, hand_shop).star().vendas_completo)
    assert "Sort" not in plan and plan.count("ShuffledHashJoin") == 3


def test_export_joins_order_dates_once(spark, small_shop):
    with ScratchSpace(spark) as scratch:
        tables = Shop(spark, small_shop).star().with_stored_carts(scratch).tables()
        input_files = [path for df in tables.values() for path in df.inputFiles()]
    assert input_files and not any(
        re.search("order_dates|raw_carts", path) for path in input_files
    )


def test_export_does_not_shuffle_amount_columns(spark, hand_shop):
    with ScratchSpace(spark) as scratch:
        all_shuffles = shuffles(
            Shop(spark, hand_shop).star().with_stored_carts(scratch).vendas_completo
        )
    (lines_shuffle,) = (
        shuffle for shuffle in all_shuffles if "quantidade" in shuffle.columns
    )
    assert not lines_shuffle.columns & {
        "valor_bruto",
        "valor_desconto",
        "valor_liquido",
    }


def test_customer_strings_are_packed_for_shuffle_and_round_trip(spark, tmp_path):
    # Synthetic strings containing the control characters used by the packed column's encoding.
    strings = [
        None,
        "",
        "\x1f",
        "\x1e",
        "\x1e0",
        "\x1e1",
        "\x1e\x1f\x1f1",
        ' São,"\n\x00',
    ]
    addresses = dict(enumerate((city, state) for city in strings for state in strings))
    users = [
        {"id": n, "address": {"city": city, "state": state}}
        for n, (city, state) in addresses.items()
    ]
    carts = [cart(n, n, line(1)) for n in (-1, *addresses)]
    shop = write_shop(
        tmp_path, raw_users=users, raw_carts=carts, raw_products=[{"id": 1}]
    )
    wide_df = Shop(spark, shop).star().vendas_completo
    (lines_shuffle,) = (
        shuffle for shuffle in shuffles(wide_df) if "quantidade" in shuffle.columns
    )
    assert not lines_shuffle.columns & {"nome_completo", "cidade", "estado"}
    actual = {
        order: (city, state)
        for order, city, state in rows(wide_df, "pedido_id", "cidade", "estado")
    }
    assert actual == addresses | {-1: (None, None)}
    assert_matches_sql(wide_df, "wide_sales", shop)


def test_validation_explodes_lines_once(spark, small_shop):
    assert (
        final_plan(quality.validation_report(spark, small_shop)).count("Generate") == 1
    )


@pytest.mark.usefixtures("skewed")
def test_heavily_duplicated_cart_is_distributed_across_partitions(spark, tmp_path):
    carts = [cart(i, 1, line(1)) for i in range(4_000)]
    order_dates = [
        {"pedido_id": i, "data_pedido": date(2025, 1, 1)} for i in range(3_000)
    ]
    shop = write_shop(tmp_path, order_dates=order_dates)
    skewed_carts = make_arrow_table("raw_carts", carts + carts[:1] * 4_000)
    pq.write_table(skewed_carts, f"{shop}/raw_carts.parquet", row_group_size=100)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, small_partition_conf):
        fact_df = model.fact_sales(spark, shop)
        rows_per_partition = Counter(rows(fact_df, F.spark_partition_id()))
        assert_matches_sql(fact_df, "fact_sales", shop)
    assert max(rows_per_partition.values()) < 1_000


@pytest.fixture
def busy_shop(tmp_path, monkeypatch):
    """2,000 regular lines, a heavily duplicated cart and many guest orders, at 100 rows per task."""
    monkeypatch.setattr("starcart.operators.spread.ROWS_PER_TASK", 100, raising=False)
    regular_carts = [
        cart(n, n % 400, line(n % 7), line(n % 3, 2, 0.35)) for n in range(1_000)
    ]
    duplicate_carts = [cart(5_000, 500, line(1), line(2))] * 300
    guest_carts = [cart(n, None, line(n % 7)) for n in range(1_000, 1_200)]
    order_dates = [
        {"pedido_id": n, "data_pedido": date(2025, 1 + n % 3, 1)} for n in range(1_100)
    ]
    return write_shop(
        tmp_path,
        raw_carts=regular_carts + duplicate_carts + guest_carts,
        order_dates=order_dates,
        raw_products=[{"id": n, "category": f"c{n % 4}"} for n in range(6)],
        raw_users=[{"id": n, "age": str(18 + n % 50)} for n in range(350)],
    )


def test_cube_aggregates_customers_in_bounded_partitions(spark, busy_shop):
    shop = Shop(spark, busy_shop)
    cube_df = sales_cube(shop.lines_with_dates(), shop.products(), shop.customers())
    customer_shuffles = [
        s for s in shuffles(cube_df) if {"cliente_id", "categoria"} <= s.columns
    ]
    assert max(s.rows for s in customer_shuffles) == 2_000
    assert all(s.rows <= 100 * s.partitions for s in customer_shuffles)
    assert_matches_sql(cube_df, "dashboard_cube", busy_shop)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = final_plan(top_n_per_group(skewed, ["key"], ["id"], 10, "place"))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_running_aggregates_partition_skewed_key_evenly(spark, skewed):
    result_df = with_running_aggregates_per_key(
        skewed, "key", ["id"], position=running_sum(F.lit(1))
    )
    materialized_df = spark.read.parquet(*result_df.inputFiles(), mergeSchema=True)
    rows_per_file_df = (
        materialized_df.where("position > 0").groupBy("_metadata.file_name").count()
    )
    sizes = [size for (size,) in rows(rows_per_file_df, "count")]
    assert sum(sizes) == skewed.where("key = 1").count()
    assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8
