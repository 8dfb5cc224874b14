"""Product performance metrics. Lines are aggregated per product before joining the catalog."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcart.functions.dates import month_label, month_start
from starcart.functions.money import from_cents, to_cents, total_money
from starcart.functions.numbers import percent, total
from starcart.functions.text import collapse_spaces, match_key
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import (
    rank_descending,
    running_sum,
    with_running_aggregates,
)
from starcart.reports.standard import compute_product_revenue
from starcart.sources.scratch import materialize


def compute_rolling_revenue(dated_lines: DataFrame) -> DataFrame:
    """Compute product revenue per selling day, with totals over the last 7 and 28 calendar days."""

    def build_trailing_window(days: int) -> WindowSpec:
        product_window = Window.partitionBy("produto_id").orderBy("day_number")
        return product_window.rangeBetween(1 - days, 0)

    daily = (
        dated_lines.filter(F.col("produto_id").isNotNull())
        .groupBy("produto_id", F.col("data_pedido").alias("data"))
        .agg(
            total_money("valor_liquido").alias("faturamento"),
            total("quantidade").alias("unidades"),
        )
        .withColumn("day_number", F.unix_date("data"))
    )
    trailing_metrics = {
        "revenue_7d": total_money("faturamento", build_trailing_window(7)),
        "revenue_28d": total_money("faturamento", build_trailing_window(28)),
        "selling_days_28d": F.count("*").over(build_trailing_window(28)),
    }
    return daily.withColumns(trailing_metrics).drop("day_number")


def rank_monthly_top_products(
    dated_lines: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top products by revenue per month and category, with their previous month's rank.

    Ties share a rank, so a group can have more than ``top_n`` rows.
    """
    monthly = (
        dated_lines.groupBy("produto_id", month_start("data_pedido").alias("month"))
        .agg(total_money("valor_liquido").alias("faturamento"))
        .join(products.select("produto_id", "categoria"), "produto_id")
    )
    partition_columns = ["month", "categoria"]
    ranked = rank_descending(
        monthly, partition_columns, "faturamento", "produto_id", "posicao"
    )
    previous_ranks = ranked.select(
        "produto_id",
        F.add_months("month", 1).alias("month"),
        F.col("posicao").alias("previous_posicao"),
    )
    top_products = (
        ranked.filter(F.col("posicao") <= top_n)
        .join(previous_ranks, ["produto_id", "month"], "left")
        .join(products.select("produto_id", "titulo"), "produto_id")
    )
    output_columns = [
        "categoria",
        "produto_id",
        "titulo",
        "faturamento",
        "posicao",
        "previous_posicao",
    ]
    return top_products.select(month_label("month").alias("ano_mes"), *output_columns)


def assign_abc_classes(
    lines: DataFrame, products: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue, highest first, and classify them by cumulative share.

    A product is in class A if higher-ranked products account for less than ``a_pct`` percent of
    revenue, in B if they account for less than ``b_pct``, and otherwise in C.
    """
    product_revenue = compute_product_revenue(lines, products).filter(
        F.col("faturamento") > 0
    )
    ranked = with_running_aggregates(
        product_revenue.fillna({"unidades": 0}),
        [],
        [F.desc("faturamento"), "produto_id"],
        posicao=running_sum(F.lit(1)),
        through=running_sum(to_cents("faturamento")),
    )
    total_cents = ranked.agg(total(to_cents("faturamento"))).first()[0]

    def is_prior_share_below(pct: int) -> Column:
        return (
            F.col("through") - to_cents("faturamento") <= (pct * total_cents - 1) // 100
        )

    abc_columns = {
        "cumulative_pct": percent(from_cents("through"), F.lit(total_cents / 100)),
        "abc_class": F.when(is_prior_share_below(a_pct), "A")
        .when(is_prior_share_below(b_pct), "B")
        .otherwise("C"),
    }
    return ranked.withColumns(abc_columns).drop("through")


def compute_days_of_supply(
    dated_lines: DataFrame, products: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compute days of supply for every catalog product at its recent sales rate.

    The rate covers the ``lookback_days`` ending on the shop's latest sale. Products in stock with
    no sales in that period are flagged as ``dead_stock``.
    """
    sales = dated_lines.filter(F.col("quantidade") > 0)
    daily = materialize(
        sales.groupBy("produto_id", "data_pedido").agg(
            F.sum("quantidade").alias("units")
        ),
        "units",
    )
    latest_sale_date = F.lit(daily.agg(F.max("data_pedido")).first()[0]).cast("date")
    is_recent = F.datediff(latest_sale_date, "data_pedido") < lookback_days
    product_sales = daily.groupBy("produto_id").agg(
        F.sum(F.when(is_recent, F.col("units"))).alias("units"),
        F.max("data_pedido").alias("last_sold"),
    )
    stock = F.col("estoque")
    units = F.coalesce("units", F.lit(0))
    return products.join(product_sales, "produto_id", "left").select(
        "produto_id",
        "estoque",
        units.alias(f"units_{lookback_days}d"),
        "last_sold",
        F.try_divide(float(lookback_days) * stock, units).alias("days_of_cover"),
        F.coalesce((stock > 0) & (units == 0), F.lit(False)).alias("dead_stock"),
    )


def find_duplicate_listings(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find products with duplicate titles, ignoring case and spacing.

    Each row includes the listing's own revenue and the total for its duplicate group.
    """
    product_revenue = lines.groupBy("produto_id").agg(
        total_money("valor_liquido").alias("faturamento")
    )
    title_key = match_key(collapse_spaces("titulo")).alias("article")
    with_title_key = products.select("produto_id", "titulo", title_key).dropna(
        subset="article"
    )
    with_revenue = with_title_key.join(product_revenue, "produto_id", "left").fillna(
        {"faturamento": 0}
    )
    listings = materialize(with_revenue, "titles")
    title_groups = listings.groupBy("article").agg(
        F.min("produto_id").alias("main_id"),
        F.count("*").alias("listings"),
        total_money("faturamento").alias("group_revenue"),
    )
    return lookup_join(
        listings, title_groups.filter(F.col("listings") > 1), "article"
    ).select(
        "produto_id", "main_id", "listings", "titulo", "faturamento", "group_revenue"
    )
