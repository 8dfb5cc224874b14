"""Forecast daily revenue per category from a linear trend and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcart.functions.dates import date_literal
from starcart.functions.money import total_money
from starcart.learning import ModelResult
from starcart.sources.scratch import materialize

DAYS_PER_WEEK = 7


def forecast_revenue(
    dated_lines: DataFrame,
    products: DataFrame,
    cutoff: date,
    horizon: int = 4 * DAYS_PER_WEEK,
    half_life_weeks: float = 26,
) -> ModelResult:
    """Forecast revenue for the ``horizon`` days after ``cutoff`` using all history up to it.

    The forecast is a category's linear trend times a day-of-week factor. The factor averages the
    category and global seasonal indices, which stabilises small categories. Trend and seasonality
    are fitted with exponentially decaying weights that halve every ``half_life_weeks``. Each row
    includes the actual revenue and a seasonal naive ``baseline`` that repeats the last observed
    week. The report compares the RMSE of the forecast and the baseline.
    """
    day = F.col("day")
    series = _build_daily_series(dated_lines, products, cutoff, horizon)
    observed = F.when(day <= 0, F.col("faturamento"))
    category_window = Window.partitionBy("categoria")
    weekday = F.pmod(day, F.lit(DAYS_PER_WEEK))
    category_weekday_window = Window.partitionBy("categoria", weekday)

    # Regress and weight on each week's midpoint so weekly seasonality cannot bias the slope.
    mid_week = (day + F.pmod(-day, F.lit(DAYS_PER_WEEK)) - DAYS_PER_WEEK // 2).cast(
        "double"
    )
    weight = F.when(
        day <= 0, F.pow(F.lit(2), mid_week / (DAYS_PER_WEEK * half_life_weeks))
    )

    def weighted_avg(value: Column, window: WindowSpec = category_window) -> Column:
        return F.sum(weight * value).over(window) / F.sum(weight).over(window)

    variance = weighted_avg(mid_week**2) - weighted_avg(mid_week) ** 2
    covariance = weighted_avg(mid_week * observed) - weighted_avg(
        mid_week
    ) * weighted_avg(observed)
    slope = F.when(
        F.min(day).over(category_window) <= -DAYS_PER_WEEK, covariance / variance
    ).otherwise(0.0)
    trend = weighted_avg(observed) + slope * (day - weighted_avg(mid_week))

    def seasonality(window: WindowSpec) -> Column:
        expected = weighted_avg(F.col("trend"), window)
        return F.when(
            expected > 0, weighted_avg(observed, window) / expected
        ).otherwise(1.0)

    factor = (
        seasonality(category_weekday_window) + seasonality(Window.partitionBy(weekday))
    ) / 2
    baseline = F.max(F.when(day > -DAYS_PER_WEEK, observed)).over(
        category_weekday_window
    )
    predictions = series.withColumn("trend", F.greatest(trend, F.lit(0.0))).select(
        "categoria",
        F.date_add(date_literal(cutoff), day).alias("data"),
        F.greatest(F.col("trend") * factor, F.lit(0.0)).alias("forecast"),
        baseline.alias("baseline"),
        "faturamento",
    )
    forecasts = materialize(
        predictions.filter(F.col("data") > date_literal(cutoff)), "forecast"
    )
    rmse_exprs = (
        F.sqrt(F.avg((F.col(name) - F.col("faturamento")) ** 2)).alias(f"{name}_rmse")
        for name in ("forecast", "baseline")
    )
    return ModelResult(forecasts, forecasts.agg(*rmse_exprs))


def _build_daily_series(
    dated_lines: DataFrame, products: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build a gap-filled daily revenue series for each category with sales by the cutoff.

    ``day`` is the offset from the cutoff. History is padded to whole weeks.
    """
    day = F.col("day")
    revenue = total_money("faturamento").alias("faturamento")
    product_revenue = dated_lines.groupBy(
        "produto_id", F.datediff("data_pedido", date_literal(cutoff)).alias("day")
    ).agg(total_money("valor_liquido").alias("faturamento"))
    with_category = product_revenue.filter(day <= horizon).join(
        products.select("produto_id", "categoria"), "produto_id"
    )
    daily = materialize(
        with_category.groupBy("categoria", "day").agg(revenue), "category-days"
    )
    num_weeks = F.ceil((1 - F.min(day)) / DAYS_PER_WEEK).cast("int")
    date_spine = (
        daily.filter(day <= 0)
        .groupBy("categoria")
        .agg(F.sequence(1 - DAYS_PER_WEEK * num_weeks, F.lit(horizon)).alias("days"))
        .select(
            "categoria", F.explode("days").alias("day"), F.lit(True).alias("wanted")
        )
    )
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("categoria", "day")
        .agg(revenue, F.some("wanted").alias("wanted"))
        .filter("wanted")
    )
