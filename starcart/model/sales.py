"""Sales at line, order and customer grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart import schemas
from starcart.functions.dates import calendar_attributes
from starcart.functions.money import (
    discount_amount,
    from_cents,
    gross_amount,
    line_amounts,
    sum_money,
    total_money,
)
from starcart.functions.numbers import sum_finite
from starcart.model.staging import get_cart_headers, explode_cart_lines
from starcart.operators.bundles import TextBundle
from starcart.operators.joins import shuffle_hash_lookup_join


def build_priced_lines(carts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode carts into lines and recompute gross, discount and net amounts from line fields.

    Invalid lines are kept, and cart-level totals are ignored.
    """
    return _with_amounts(explode_cart_lines(carts, keep_empty))


def _with_amounts(lines: DataFrame) -> DataFrame:
    return lines.withColumns(line_amounts("preco_unit", "quantidade", "desconto_pct"))


def build_sales_fact(dated_carts: DataFrame) -> DataFrame:
    """Build ``fato_vendas``, one priced row per line, from carts with a ``data_pedido`` column."""
    return build_priced_lines(dated_carts).select(*schemas.FACT_SALES.names)


def wide_sales(
    dated_carts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build ``vendas_completo``: every fact row with its product, customer and calendar attributes.

    Unmatched rows are kept with null attributes. Customers are joined before carts are exploded, so
    lines are shuffled only for the product join. Amounts and calendar attributes depend only on line
    fields and are added after that shuffle. Tasks keep a dimension partition in memory, not lines.
    """
    users = customers.withColumnRenamed("cliente_id", "userId")
    # Customer strings repeat on every line, so pack them to shrink the product join's shuffle.
    attribute_dtypes = users.drop("userId").dtypes
    text_bundle = TextBundle(
        tuple(name for name, dtype in attribute_dtypes if dtype == "string")
    )
    with_customer = shuffle_hash_lookup_join(
        dated_carts, text_bundle.pack(users), "userId", "left"
    )
    with_product = shuffle_hash_lookup_join(
        explode_cart_lines(with_customer), products, "produto_id", "left"
    )
    enriched = _with_amounts(with_product).withColumns(
        calendar_attributes("data_pedido")
    )
    return text_bundle.unpack(enriched).select(*schemas.WIDE_SALES.names)


def cart_value() -> Column:
    """Return the net value of a cart or cart event row. Unpriced lines and empty carts count as 0.

    Amounts match :func:`build_priced_lines` but are summed within the array. This needs no shuffle,
    so it also works on streaming DataFrames.
    """

    # Use two transforms because Spark does not eliminate common subexpressions inside a lambda.
    def to_priced_line(item: Column) -> Column:
        gross = gross_amount(item["price"], item["quantity"])
        return F.struct(gross.alias("gross"), item["discountPercentage"].alias("pct"))

    def to_net_cents(line: Column) -> Column:
        return F.rint(
            (line["gross"] - discount_amount(line["gross"], line["pct"])) * 100
        )

    return from_cents(
        sum_finite(F.transform(F.transform("products", to_priced_line), to_net_cents))
    )


def get_distinct_orders(carts: DataFrame) -> DataFrame:
    """Return each distinct ``pedido_id`` that has at least one line, with its ``cliente_id``."""
    return (
        get_cart_headers(carts)
        .groupBy("pedido_id")
        .agg(F.min("cliente_id").alias("cliente_id"))
    )


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order with its customer, ``line_count`` and ``valor_liquido``.

    All lines of an order must have the same customer. They are co-located, so partial aggregation
    sums them before the shuffle. The net value is null if no line has one.
    """
    return lines.groupBy("pedido_id").agg(
        F.min("cliente_id").alias("cliente_id"),
        F.count("*").alias("line_count"),
        sum_money("valor_liquido").alias("valor_liquido"),
    )


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_order_totals` rows to ``pedidos`` and ``faturamento`` per customer."""
    return orders.groupBy("cliente_id").agg(
        F.count("*").alias("pedidos"), total_money("valor_liquido").alias("faturamento")
    )
