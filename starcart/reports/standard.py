"""Standard sales reports.

``sales_df`` is the fact table or any coarser-grained table with the same column names, such as
order totals. Sales are aggregated before dimension joins to avoid skew from popular products or
very active customers. All reports include invalid lines, but each drops rows with no match in the
dimension it uses, so totals may differ between reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.concurrency import run_for_each
from starcart.functions.dates import month_label, month_start
from starcart.functions.money import (
    average_money,
    from_cents,
    rounded_percent,
    sum_cents,
    sum_money,
    total_money,
)
from starcart.model.star import Star
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import rank_descending
from starcart.sources.scratch import materialize

ASCENDING, DESCENDING = True, False

# Sort columns and directions for each of the seven reports.
REPORT_ORDER = {
    "monthly_revenue": {"ano_mes": ASCENDING},
    "top_products": {
        "faturamento": DESCENDING,
        "produto_id": ASCENDING,
        "titulo": ASCENDING,
        "categoria": ASCENDING,
    },
    "category_share": {"faturamento": DESCENDING, "categoria": ASCENDING},
    "product_rank_in_category": {
        "categoria": ASCENDING,
        "posicao": ASCENDING,
        "produto_id": ASCENDING,
    },
    "revenue_moving_avg": {"ano_mes": ASCENDING},
    "avg_ticket_by_age_band": {"ticket_medio": DESCENDING, "faixa_etaria": ASCENDING},
    "orphan_orders": {"valor_pedido": DESCENDING, "pedido_id": ASCENDING},
}


def sort_report(report_name: str, df: DataFrame) -> DataFrame:
    """Apply the sort order for ``report_name``. Reapply it after reading a stored report."""
    sort_order = REPORT_ORDER[report_name]
    return df.orderBy(*sort_order, ascending=list(sort_order.values()))


def monthly_revenue(
    sales_df: DataFrame, calendar_df: DataFrame | None = None
) -> DataFrame:
    """Return net revenue for each month with sales, oldest first, excluding undated sales.

    If ``calendar_df`` is given, group by its ``ano_mes`` and exclude dates it does not cover.
    """
    dated_df = sales_df.filter(F.col("data_pedido").isNotNull())
    revenue = sum_money("valor_liquido").alias("faturamento")
    if calendar_df is None:
        by_month_df = dated_df.groupBy(month_start("data_pedido").alias("month")).agg(
            revenue
        )
        monthly_df = by_month_df.select(
            month_label("month").alias("ano_mes"), "faturamento"
        )
    else:
        daily_df = (
            dated_df.groupBy(F.col("data_pedido").alias("data"))
            .agg(revenue)
            .join(calendar_df, "data")
        )
        monthly_df = daily_df.groupBy("ano_mes").agg(
            sum_money("faturamento").alias("faturamento")
        )
    return sort_report("monthly_revenue", monthly_df)


def revenue_moving_avg(monthly_df: DataFrame, months: int = 3) -> DataFrame:
    """Add a trailing moving average to the output of :func:`monthly_revenue`.

    Months without sales have no row, so they are skipped rather than counted as zero.
    """
    # An unpartitioned window is safe here: there is only one row per month.
    window = Window.orderBy("ano_mes").rowsBetween(1 - months, 0)
    moving_avg = average_money(
        sum_money("faturamento", window), F.count("faturamento").over(window)
    )
    return sort_report(
        "revenue_moving_avg",
        monthly_df.withColumn(f"media_movel_{months}m", moving_avg),
    )


def compute_product_revenue(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate net revenue and units per sold catalog product for the three product reports.

    Products that share a title are not merged. Duplicate dimension rows multiply a product's
    sales, as they would in a SQL join.
    """
    product_sales_df = sales_df.groupBy("produto_id").agg(
        sum_cents("valor_liquido").alias("cents"), F.sum("quantidade").alias("units")
    )
    product_columns = ["produto_id", "titulo", "categoria"]
    product_counts_df = products_df.groupBy(*product_columns).agg(
        F.count("*").alias("copies")
    )
    return product_sales_df.join(product_counts_df, "produto_id").select(
        *product_columns,
        from_cents(F.col("cents") * F.col("copies")).alias("faturamento"),
        (F.col("units") * F.col("copies")).alias("unidades"),
    )


def top_products(product_revenue_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest-revenue rows of :func:`compute_product_revenue`, lower id first on ties."""
    return sort_report("top_products", product_revenue_df).limit(top_n)


def category_share(product_revenue_df: DataFrame) -> DataFrame:
    """Roll up :func:`compute_product_revenue` to category totals and percentages, largest first."""
    categories_df = product_revenue_df.groupBy("categoria").agg(
        sum_money("faturamento").alias("faturamento")
    )
    # An unpartitioned window is safe here: there is only one row per category.
    share = rounded_percent(
        "faturamento", sum_money("faturamento", Window.partitionBy())
    )
    return sort_report(
        "category_share", categories_df.withColumn("pct_do_total", share)
    )


def product_rank_in_category(product_revenue_df: DataFrame) -> DataFrame:
    """Rank :func:`compute_product_revenue` rows by revenue per category; ties share a rank."""
    selected_df = product_revenue_df.select(
        "categoria", "produto_id", "titulo", "faturamento"
    )
    ranked_df = rank_descending(
        selected_df, ["categoria"], "faturamento", "produto_id", "posicao"
    )
    return sort_report("product_rank_in_category", ranked_df)


def compute_order_values(sales_df: DataFrame) -> DataFrame:
    """Aggregate net value per order and customer for the two customer reports."""
    return sales_df.groupBy("pedido_id", "cliente_id").agg(
        sum_money("valor_liquido").alias("valor_pedido")
    )


def avg_ticket_by_age_band(
    orders_df: DataFrame, customers_df: DataFrame, unique_keys: bool = False
) -> DataFrame:
    """Return the distinct order count and average order value per age band, highest average first.

    ``orders_df`` is the output of :func:`compute_order_values`. Set ``unique_keys`` only if each
    order has one customer and each customer has one row. Per-customer order counts can then be
    summed, which avoids two full shuffles of the orders.
    """
    age_bands_df = customers_df.select("cliente_id", "faixa_etaria")
    revenue = sum_money("valor_pedido").alias("valor_pedido")
    if unique_keys:
        customer_totals_df = orders_df.groupBy("cliente_id").agg(
            F.count("pedido_id").alias("pedidos"), revenue
        )
        joined_df = customer_totals_df.join(age_bands_df, "cliente_id")
        order_count = F.sum("pedidos")
    else:
        joined_df = lookup_join(orders_df, age_bands_df, "cliente_id")
        order_count = F.count_distinct("pedido_id")
    totals_df = joined_df.groupBy("faixa_etaria").agg(
        order_count.alias("pedidos"), revenue
    )
    averages_df = totals_df.withColumn(
        "ticket_medio", average_money("valor_pedido", "pedidos")
    )
    return sort_report("avg_ticket_by_age_band", averages_df.drop("valor_pedido"))


def orphan_orders(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return :func:`compute_order_values` rows with a null or unknown customer, largest first."""
    orphans_df = lookup_join(
        orders_df, customers_df.select("cliente_id"), "cliente_id", "left_anti"
    )
    return sort_report("orphan_orders", orphans_df.select(*orders_df.columns))


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions used by :func:`sales_summary`."""
    return [
        total_money("valor_liquido").alias("faturamento"),
        F.min("data_pedido").alias("first_date"),
        F.max("data_pedido").alias("last_date"),
    ]


def sales_summary(sales_df: DataFrame) -> DataFrame:
    """Return a single row with total net revenue and the first and last order dates."""
    return sales_df.agg(*summary_aggregates())


def run_reports(star: Star) -> dict[str, DataFrame]:
    """Build all seven sorted reports, keyed by name, using three scans of the fact table."""
    fact_df = star.fato_vendas
    base_dfs = {
        "monthly": monthly_revenue(fact_df, star.dim_calendario),
        "products": compute_product_revenue(fact_df, star.dim_produtos),
        "orders": compute_order_values(fact_df),
    }
    materialized_dfs = run_for_each(
        fact_df.sparkSession, base_dfs, lambda name: materialize(base_dfs[name], name)
    )
    monthly_df, product_revenue_df, orders_df = materialized_dfs.values()
    return {
        "monthly_revenue": sort_report("monthly_revenue", monthly_df),
        "top_products": top_products(product_revenue_df),
        "category_share": category_share(product_revenue_df),
        "product_rank_in_category": product_rank_in_category(product_revenue_df),
        "revenue_moving_avg": revenue_moving_avg(monthly_df),
        "avg_ticket_by_age_band": avg_ticket_by_age_band(orders_df, star.dim_clientes),
        "orphan_orders": orphan_orders(orders_df, star.dim_clientes),
    }
