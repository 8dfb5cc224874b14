"""Cubes, rollups and pivot tables that a dashboard can show without querying the fact table."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcart.functions.bands import PRICE_BANDS
from starcart.functions.dates import month_label, month_start
from starcart.functions.money import total_money
from starcart.functions.numbers import percent, total
from starcart.model.sales import compute_customer_totals
from starcart.operators.joins import shuffle_hash_lookup_join, lookup_join
from starcart.operators.spread import KeyLoad

GEOGRAPHY_COLUMNS = ("pais", "estado", "cidade")
PRICE_COLUMNS = (
    "under_10",
    "from_10",
    "from_50",
    "from_200",
    "from_1000",
    "unknown_price",
)

# Customer count columns for each subtotal, ordered by cube level.
_CUSTOMER_COUNTS = (
    "buyers_in_cell",
    "buyers_in_month",
    "buyers_in_category",
    "buyers_in_all",
)


def sales_cube(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    key_load: KeyLoad | None = None,
) -> DataFrame:
    """Build a sales cube over month, category and age band, with exact distinct counts.

    ``level`` is the grouping id: it adds 4 for a total over months, 2 over categories and 1 over
    age bands. This distinguishes subtotals from the nulls of undated or orphaned lines. ``lines``
    must include ``data_pedido`` and ``line_no``.

    A plain cube with two distinct counts would expand each line 24 times. Instead, each order and
    each customer is counted on exactly one row per subtotal. That makes the counts additive, so the
    cube runs on a few thousand pre-aggregated cells.

    Lines are partitioned by customer once, with a bounded number per task. Pass their ``key_load``
    by ``cliente_id`` if it can be computed more cheaply than from ``lines``.
    """
    dimensions = ["month", "categoria", "faixa_etaria"]
    count_columns = ["orders", "orders_begun", *_CUSTOMER_COUNTS]

    def aggregate_cells(df: DataFrame) -> DataFrame:
        age_bands = customers.select("cliente_id", "faixa_etaria").hint("shuffle_hash")
        return (
            _with_customer_counts(_aggregate_customer_sales(df))
            .join(age_bands, "cliente_id", "left")
            .groupBy(*dimensions)
            .agg(
                *_sales_aggregates(),
                *(F.sum(name).alias(name) for name in count_columns),
            )
        )

    categories = products.select("produto_id", "categoria")
    with_category = shuffle_hash_lookup_join(lines, categories, "produto_id", "left")
    cells = (key_load or KeyLoad.of(lines, "cliente_id")).aggregate(
        with_category, aggregate_cells
    )
    # In totals over categories, count each order once, under the category of its first line.
    order_count = F.when(F.grouping("categoria") == 1, F.sum("orders_begun")).otherwise(
        F.sum("orders")
    )
    level = F.grouping_id().cast("int")
    customer_count = F.get(
        F.array(*map(F.sum, _CUSTOMER_COUNTS)), F.shiftright(level, 1)
    )
    cube = cells.cube(*dimensions).agg(
        level.alias("level"),
        *_sales_aggregates(),
        order_count.alias("pedidos"),
        customer_count.alias("clientes"),
    )
    return cube.select(
        "level",
        month_label("month").alias("ano_mes"),
        "categoria",
        "faixa_etaria",
        "valor_bruto",
        "faturamento",
        "unidades",
        "pedidos",
        "clientes",
        (F.col("faturamento") / F.col("pedidos")).alias("ticket_medio"),
    )


def _sales_aggregates() -> list[Column]:
    return [
        total_money("valor_bruto").alias("valor_bruto"),
        total_money("faturamento").alias("faturamento"),
        total("unidades").alias("unidades"),
    ]


def _aggregate_customer_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales and order counts by customer, month and category."""
    return (
        lines.withColumnsRenamed(
            {"valor_liquido": "faturamento", "quantidade": "unidades"}
        )
        .groupBy(
            "pedido_id",
            "cliente_id",
            month_start("data_pedido").alias("month"),
            "categoria",
        )
        .agg(
            *_sales_aggregates(), F.some(F.col("line_no") == 1).alias("has_first_line")
        )
        .groupBy("cliente_id", "month", "categoria")
        .agg(
            *_sales_aggregates(),
            F.count("*").alias("orders"),
            F.count_if("has_first_line").alias("orders_begun"),
        )
    )


def _with_customer_counts(customer_cells: DataFrame) -> DataFrame:
    """Flag one cell per customer and subtotal. A customer has at most months x categories cells."""

    def build_customer_window(column: str) -> WindowSpec:
        return Window.partitionBy("cliente_id").orderBy(column)

    def is_first_occurrence(column: str) -> Column:
        matches_previous = (
            F.lag(column).over(build_customer_window(column)).eqNullSafe(F.col(column))
        )
        return (
            F.row_number().over(build_customer_window(column)) == 1
        ) | ~matches_previous

    is_first_row = F.row_number().over(build_customer_window("month")) == 1
    flags = (
        F.lit(True),
        is_first_occurrence("month"),
        is_first_occurrence("categoria"),
        is_first_row,
    )
    has_customer_id = F.col("cliente_id").isNotNull()
    return customer_cells.withColumns(
        {
            name: (has_customer_id & flag).cast("int")
            for name, flag in zip(_CUSTOMER_COUNTS, flags)
        }
    )


def build_geography_rollup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up known customers' sales by country, state and city (``depth`` 1 to 3) and overall (0).

    ``pct_of_parent`` is a location's share of its parent's revenue.
    """
    buyers = compute_customer_totals(orders).join(
        customers.select("cliente_id", *GEOGRAPHY_COLUMNS), "cliente_id"
    )
    rollup = buyers.rollup(*GEOGRAPHY_COLUMNS).agg(
        (len(GEOGRAPHY_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        total_money("faturamento").alias("faturamento"),
        F.sum("pedidos").alias("pedidos"),
        F.count("*").alias("clientes"),
    )
    depth = F.col("depth")
    parent_keys = [
        F.when(depth > level, F.col(name))
        for level, name in enumerate(GEOGRAPHY_COLUMNS[:-1], start=1)
    ]
    parent_revenue = total_money("faturamento", Window.partitionBy(depth, *parent_keys))
    share = F.when(depth > 0, percent("faturamento", parent_revenue))
    return rollup.select(
        "depth",
        *GEOGRAPHY_COLUMNS,
        "faturamento",
        "pedidos",
        "clientes",
        share.alias("pct_of_parent"),
    )


def pivot_revenue_by_age_and_price_band(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Pivot net revenue to age band rows and catalog price band columns, excluding orphaned lines."""

    def sum_band_revenue(band: str) -> Column:
        return total_money(F.when(F.col("faixa_preco") == band, F.col("valor_liquido")))

    price_bands = zip(
        (*PRICE_BANDS.labels, PRICE_BANDS.unknown), PRICE_COLUMNS, strict=True
    )
    per_customer = (
        lookup_join(lines, products.select("produto_id", "faixa_preco"), "produto_id")
        .groupBy("cliente_id")
        .agg(
            *(sum_band_revenue(band).alias(name) for band, name in price_bands),
            total_money("valor_liquido").alias("faturamento"),
        )
    )
    return (
        per_customer.join(customers.select("cliente_id", "faixa_etaria"), "cliente_id")
        .groupBy("faixa_etaria")
        .agg(
            *(total_money(name).alias(name) for name in (*PRICE_COLUMNS, "faturamento"))
        )
    )
