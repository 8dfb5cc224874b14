"""Tests for staging, order date backfill and the star schema."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart import schemas
from starcart.model import queries
from starcart.model.dating import DEFAULT_BACKFILL, Backfill
from starcart.model.dimensions import build_product_dimension
from starcart.model.sales import cart_value, compute_order_totals, build_priced_lines
from starcart.model.shop import Shop
from starcart.model.staging import flatten_customers, flatten_products
from tests.support import cart, make_df, line, rows, sorted_rows, write_shop


def test_flatten_preserves_unmapped_fields_at_any_depth(spark):
    schema = "id long, address struct<city: string, geo: struct<`x.y`: double>>, tags array<string>"
    users = make_df(spark, schema, [(1, ("Faro", (1.5,)), ["new"]), (2, None, None)])
    flattened = flatten_customers(users)
    assert flattened.columns == ["cliente_id", "cidade", "address_geo_x.y", "tags"]
    assert rows(flattened) == [(1, "Faro", 1.5, ["new"]), (2, None, None, None)]


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="titulo"):
        flatten_products(make_df(spark, "title string, Titulo string", []))


def test_product_dimension_uses_default_when_brand_column_is_missing(spark, hand_shop):
    products = Shop(spark, hand_shop).raw("raw_products").drop("brand")
    assert set(rows(build_product_dimension(products), "marca")) == {("Sem marca",)}


def test_builds_star_schema_from_handcrafted_data(spark, hand_shop):
    star = Shop(spark, hand_shop).star()
    tables = star.tables()
    assert [table.count() for table in tables.values()] == [4, 4, 95, 7, 7]
    for name, table in tables.items():
        assert (
            table.schema.simpleString() == schemas.EXPORTED_TABLES[name].simpleString()
        )
    assert rows(star.validation) == [(1, 1, 1, 1)]
    columns = ["pedido_id", "produto_id", "valor_liquido", "marca", "faixa_etaria"]
    assert sorted_rows(star.vendas_completo, *columns) == [
        (10, 1, 20.0, "Acme", "18-24"),
        (10, 2, 20.0, "Sem marca", "18-24"),
        (11, 3, 1.13, "Acme", "25-34"),
        (12, 4, 5.0, "Acme", None),
        (12, 77, 4.0, None, None),
        (13, 1, 0.0, "Acme", None),
        (13, 4, -1.0, "Acme", None),
    ]


def test_calendar_spans_only_carts_with_lines(spark, tmp_path):
    order_dates = {1: date(2024, 2, 29), 2: date(2020, 1, 1), 3: date(2030, 1, 1)}
    shop = write_shop(
        tmp_path,
        raw_carts=[cart(1, 1, line(1)), cart(2, 1)],
        order_dates=[
            {"pedido_id": order_id, "data_pedido": day}
            for order_id, day in order_dates.items()
        ],
    )
    assert rows(queries.dim_calendar(spark, shop), "data") == [(date(2024, 2, 29),)]


def test_backfilled_calendar_has_no_gaps(spark, odd_shop):
    star = Shop(spark, odd_shop).star(DEFAULT_BACKFILL)
    order_dates = [day for (day,) in rows(star.fato_vendas, "data_pedido")]
    calendar = [day.toordinal() for (day,) in sorted_rows(star.dim_calendario, "data")]
    assert calendar == list(
        range(min(order_dates).toordinal(), max(order_dates).toordinal() + 1)
    )


def test_cart_value_equals_sum_of_line_totals(spark, odd_shop):
    carts = Shop(spark, odd_shop).carts().dropDuplicates(["id"])
    order_totals = dict(
        rows(
            compute_order_totals(build_priced_lines(carts)),
            "pedido_id",
            "valor_liquido",
        )
    )
    cart_values = dict(rows(carts, "id", cart_value()))
    assert cart_values == {
        order_id: order_totals.get(order_id) or 0.0 for order_id in cart_values
    }


@pytest.mark.parametrize(
    ("end", "months", "start"),
    [
        (date(2026, 6, 20), 18, date(2024, 12, 20)),
        (date(2026, 8, 31), 18, date(2025, 2, 28)),
        (date(2024, 3, 31), 1, date(2024, 2, 29)),
    ],
)
def test_backfill_start_subtracts_calendar_months(end, months, start):
    assert Backfill(end, months).start == start


def test_backfill_rejects_empty_window():
    with pytest.raises(ValueError):
        Backfill(months=0)


def test_backfilled_date_density_increases_linearly_regardless_of_id_range(
    spark, medium_shop
):
    order_dates = sorted_rows(queries.backfill_order_dates(spark, medium_shop))
    offsets = np.array([(day - date(2024, 12, 20)).days for _, day in order_dates])
    assert offsets.min() >= 0 and offsets.max() < 547
    cutoffs = np.arange(548)
    for sample in (offsets, offsets[: len(offsets) // 2]):
        ecdf = np.searchsorted(np.sort(sample), cutoffs) / len(sample)
        assert np.abs(ecdf - (cutoffs / 547) ** 2).max() <= 0.005 + 2 / math.sqrt(
            len(sample)
        )


def test_backfilled_date_depends_only_on_id_and_seed(spark):
    def backfill_dates(orders, seed):
        return dict(
            rows(orders, "id", Backfill(DEFAULT_BACKFILL.end, seed=seed).date_of("id"))
        )

    baseline = backfill_dates(spark.range(500), seed=42)
    superset = spark.range(-500, 900).repartition(5).select(F.col("id").cast("int"))
    assert baseline.items() <= backfill_dates(superset, seed=42).items()
    assert (
        len(baseline.items() & backfill_dates(spark.range(500), seed=43).items()) < 10
    )
