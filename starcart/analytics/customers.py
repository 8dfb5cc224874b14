"""Customer behaviour metrics, computed from order totals.

Orders can be heavily skewed: one account may place a third of them. To keep such a customer's
orders out of a single window partition, they are first aggregated by month or split into slices by
:mod:`starcart.operators.ordered`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions.dates import month_label, month_start
from starcart.functions.money import from_cents, to_cents, total_money
from starcart.functions.numbers import percent
from starcart.model.sales import compute_customer_totals
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import (
    previous_value,
    running_sum,
    with_running_aggregates_per_key,
)
from starcart.operators.quantiles import compute_exact_percentiles, with_quantile_scores
from starcart.operators.series import fill_gaps
from starcart.operators.top import top_n_per_group
from starcart.sources.scratch import materialize

ORDER_VALUE_PERCENTILES = {
    "min_value": 0.0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p99": 0.99,
    "max_value": 1.0,
}


def _filter_identified_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("cliente_id").isNotNull())


def _order_value() -> Column:
    return F.coalesce("valor_liquido", F.lit(0.0))


def build_customer_profiles(dated_orders: DataFrame) -> DataFrame:
    """Return each customer's recency, order count and total spend.

    Recency is the number of days from the customer's last order to the shop's last order.
    """
    per_customer = (
        _filter_identified_orders(dated_orders)
        .groupBy("cliente_id")
        .agg(
            F.max("data_pedido").alias("last_date"),
            F.count("*").alias("pedidos"),
            total_money("valor_liquido").alias("faturamento"),
        )
    )
    materialized = materialize(per_customer, "buyers")
    latest_order_date = F.lit(materialized.agg(F.max("last_date")).first()[0]).cast(
        "date"
    )
    recency = F.datediff(latest_order_date, "last_date").alias("recency_days")
    return materialized.select("cliente_id", recency, "pedidos", "faturamento")


def compute_rfm_scores(dated_orders: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary scores from 1 to 5 to :func:`build_customer_profiles`."""
    rfm_metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("pedidos"),
        "m_score": to_cents("faturamento"),
    }
    return with_quantile_scores(
        build_customer_profiles(dated_orders), rfm_metrics, levels=5
    )


def compute_cohort_retention(dated_orders: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer by first-purchase cohort."""
    customer_months = (
        _filter_identified_orders(dated_orders)
        .groupBy("cliente_id", month_start("data_pedido").alias("month"))
        .agg(total_money("valor_liquido").alias("faturamento"))
        .withColumn("joined", F.min("month").over(Window.partitionBy("cliente_id")))
    )
    cohort_months = customer_months.groupBy("joined", "month").agg(
        F.count("*").alias("clientes"), total_money("faturamento").alias("faturamento")
    )
    cohort_window = Window.partitionBy("joined").orderBy("month")
    cohort_size = F.first("clientes").over(cohort_window)
    return cohort_months.select(
        month_label("joined").alias("cohort"),
        F.months_between("month", "joined").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "clientes",
        percent("clientes", cohort_size).alias("retention_pct"),
        "faturamento",
        (total_money("faturamento", cohort_window) / cohort_size).alias(
            "value_per_customer"
        ),
    )


def compute_monthly_customer_lifecycle(dated_orders: DataFrame) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per calendar month."""
    month = month_start("data_pedido").alias("month")
    customer_months = (
        _filter_identified_orders(dated_orders).select("cliente_id", month).distinct()
    )
    last_active_month = F.lag("month").over(
        Window.partitionBy("cliente_id").orderBy("month")
    )
    previous_month = F.add_months("month", -1)
    monthly = (
        customer_months.withColumn("last_seen", last_active_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("clientes"),
            F.count_if(F.col("last_seen").isNull()).alias("first_time"),
            F.count_if(F.col("last_seen") == previous_month).alias("retained"),
            F.count_if(F.col("last_seen") < previous_month).alias("returned"),
        )
    )
    lapsed = F.lag("clientes", default=0).over(Window.orderBy("month")) - F.col(
        "retained"
    )
    return fill_gaps(monthly, "month", "month").select(
        month_label("month").alias("ano_mes"),
        *monthly.columns[1:],
        lapsed.alias("lapsed"),
    )


def build_order_history(dated_orders: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Return each order's per-customer sequence number, days since prior order and running spend.

    ``value_prior_90d`` covers the ``lookback_days`` before the order date. To compute it in the
    same scan, each order emits a second row on the day it expires from the lookback window: recent
    spend is then all spend before the current day minus expired spend.
    """
    is_placed, cents = F.col("placed"), F.col("cents")
    expiry_date = F.date_add("data_pedido", lookback_days + 1)
    events = (
        _filter_identified_orders(dated_orders)
        .select(
            "pedido_id",
            "cliente_id",
            "data_pedido",
            to_cents(_order_value()).alias("cents"),
        )
        .withColumn("placed", F.explode(F.lit([True, False])))
        .withColumn(
            "data_pedido",
            F.when(is_placed, F.col("data_pedido")).otherwise(expiry_date),
        )
    )
    running_totals = with_running_aggregates_per_key(
        events,
        "cliente_id",
        ["data_pedido", "placed", "pedido_id"],
        order_no=running_sum(is_placed.cast("int")),
        previous_date=previous_value(F.when(is_placed, F.col("data_pedido"))),
        spent=running_sum(F.when(is_placed, cents)),
        spent_today=running_sum(F.when(is_placed, cents), restart_on=["data_pedido"]),
        dropped_out=running_sum(F.when(~is_placed, cents)),
    )
    recent_spend = F.col("spent") - F.col("spent_today") - F.col("dropped_out")
    return running_totals.filter(is_placed).select(
        "pedido_id",
        "cliente_id",
        "data_pedido",
        from_cents(cents).alias("valor_pedido"),
        "order_no",
        F.datediff("data_pedido", "previous_date").alias("days_since_previous"),
        from_cents("spent").alias("running_value"),
        from_cents(recent_spend).alias(f"value_prior_{lookback_days}d"),
    )


def get_top_customers_by_state(
    orders: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's top known customers by revenue, with their share of state revenue.

    Ties are broken by the lowest customer id.
    """
    state_columns = ["pais", "estado"]
    with_state = compute_customer_totals(orders).join(
        customers.select("cliente_id", *state_columns), "cliente_id"
    )
    # A struct join key still matches when the country or state is null.
    buyers = materialize(with_state, "buyers").withColumn(
        "state", F.struct(*state_columns)
    )
    state_totals = buyers.groupBy("state").agg(
        total_money("faturamento").alias("state_revenue")
    )
    top_customers = top_n_per_group(
        buyers, state_columns, [F.desc("faturamento"), "cliente_id"], top_n, "posicao"
    )
    share = percent("faturamento", "state_revenue").alias("pct_of_state")
    return top_customers.join(state_totals, "state").select(
        *state_columns, "posicao", "cliente_id", "pedidos", "faturamento", share
    )


def compute_order_value_percentiles(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the exact min, max, quartiles and 99th percentile of order value per age band."""
    with_age_band = lookup_join(
        orders, customers.select("cliente_id", "faixa_etaria"), "cliente_id"
    )
    percentiles = compute_exact_percentiles(
        with_age_band, ["faixa_etaria"], _order_value(), ORDER_VALUE_PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "pedidos")
