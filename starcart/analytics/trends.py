"""Revenue trends from dated sales. Windows run on daily or monthly aggregates, never on lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions.dates import calendar_attributes, month_label, month_start
from starcart.functions.money import from_cents, to_cents, total_money
from starcart.functions.numbers import percent, total
from starcart.operators.series import fill_gaps


def compute_monthly_growth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, MoM and YoY percent growth, and year-to-date totals.

    Months without sales are filled with 0. Growth is null if the base month has no positive revenue.
    """
    per_product = lines.groupBy(
        "produto_id", month_start("data_pedido").alias("month")
    ).agg(total_money("valor_liquido").alias("faturamento"))
    monthly = (
        per_product.join(products.select("produto_id", "categoria"), "produto_id")
        .groupBy("categoria", "month")
        .agg(total_money("faturamento").alias("faturamento"))
    )

    def compute_growth_pct(months: int) -> Column:
        base = F.lag("faturamento", months).over(
            Window.partitionBy("categoria").orderBy("month")
        )
        return F.when(base > 0, percent(F.col("faturamento") - base, base))

    ytd_window = Window.partitionBy("categoria", F.year("month")).orderBy("month")
    return fill_gaps(monthly, "month", "month", by=["categoria"]).select(
        "categoria",
        month_label("month").alias("ano_mes"),
        "faturamento",
        compute_growth_pct(1).alias("mom_pct"),
        compute_growth_pct(12).alias("yoy_pct"),
        total_money("faturamento", ytd_window).alias("year_to_date"),
    )


def compute_weekday_profile(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and average daily revenue per quarter and weekday.

    The average includes days without sales.
    """
    revenue = total_money("valor_liquido").alias("faturamento")
    daily = orders.groupBy("data_pedido").agg(F.count("*").alias("pedidos"), revenue)
    return (
        fill_gaps(daily, "data_pedido", "day")
        .withColumns(calendar_attributes("data_pedido"))
        .groupBy("ano", "trimestre", "dia_semana", "nome_dia", "fim_de_semana")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("pedidos").alias("pedidos"),
            total_money("faturamento").alias("faturamento"),
        )
        .withColumn("revenue_per_day", F.col("faturamento") / F.col("day_count"))
    )


def detect_sales_anomalies(
    orders: DataFrame, lookback_weeks: int = 8, factor: float = 2.0
) -> DataFrame:
    """Find days with at least ``factor`` times more (``peak``) or fewer (``dip``) orders than expected.

    The expected count is the median for the same weekday over the previous ``lookback_weeks``. Days
    with insufficient history or an expected count of zero are skipped.
    """
    daily = orders.groupBy(F.col("data_pedido").alias("data")).agg(
        F.count("*").alias("pedidos")
    )
    lookback_window = (
        Window.partitionBy(F.weekday("data"))
        .orderBy("data")
        .rowsBetween(-lookback_weeks, -1)
    )
    history = F.sort_array(F.collect_list("pedidos").over(lookback_window))
    median = (
        F.get(history, (lookback_weeks - 1) // 2) + F.get(history, lookback_weeks // 2)
    ) / 2
    ratio = F.col("ratio")
    return (
        fill_gaps(daily, "data", "day")
        .withColumn("expected", F.when(F.size(history) == lookback_weeks, median))
        .withColumn("ratio", F.try_divide("pedidos", "expected"))
        .withColumn(
            "direction",
            F.when(ratio >= factor, "peak").when(ratio <= 1 / factor, "dip"),
        )
        .filter(F.col("direction").isNotNull())
    )


def compute_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose monthly revenue change into volume, price, and products gained and lost.

    Only priced lines with a product and a positive quantity are included. For products sold in both
    months, the volume effect is the change in units times the previous month's average price, and
    the price effect is the remainder. The four effects sum to the total change.
    """
    valid_lines = lines.filter(F.col("quantidade") > 0).dropna(
        subset=["produto_id", "valor_liquido"]
    )
    per_product = valid_lines.groupBy(
        "produto_id", month_start("data_pedido").alias("month")
    ).agg(
        F.sum(to_cents("valor_liquido")).alias("cents"),
        F.sum("quantidade").alias("units"),
    )
    product_window = Window.partitionBy("produto_id").orderBy("month")
    is_consecutive = F.lag("month").over(product_window) == F.add_months("month", -1)
    with_prior_sales = per_product.withColumn(
        "before",
        F.when(is_consecutive, F.lag(F.struct("cents", "units")).over(product_window)),
    )
    prior_sales = F.col("before")
    volume_effect = (
        (F.col("units") - prior_sales["units"])
        * from_cents(prior_sales["cents"])
        / prior_sales["units"]
    )
    monthly = with_prior_sales.groupBy("month").agg(
        total("cents").alias("cents"),
        total(F.when(prior_sales.isNotNull(), F.col("cents"))).alias("kept_now"),
        total(prior_sales["cents"]).alias("kept_before"),
        # Sum as decimal so the result is deterministic regardless of partition order.
        total(volume_effect.cast("decimal(28,12)")).cast("double").alias("volume"),
    )
    prior_total = F.lag("cents").over(Window.orderBy("month"))
    with_prior_total = fill_gaps(monthly, "month", "month").withColumn(
        "previous", prior_total
    )
    retained_revenue_change = from_cents(F.col("kept_now") - F.col("kept_before"))
    return with_prior_total.filter(F.col("previous").isNotNull()).select(
        month_label("month").alias("ano_mes"),
        from_cents("previous").alias("previous_revenue"),
        from_cents("cents").alias("faturamento"),
        F.round("volume", 6).alias("volume_effect"),
        F.round(retained_revenue_change - F.col("volume"), 6).alias("price_effect"),
        from_cents(F.col("cents") - F.col("kept_now")).alias("gained"),
        from_cents(F.col("kept_before") - F.col("previous")).alias("lost"),
    )
