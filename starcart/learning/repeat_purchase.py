"""Predict which customers will make a repeat purchase."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions.dates import date_literal
from starcart.functions.numbers import total
from starcart.learning import ModelResult
from starcart.sources.scratch import ScratchSpace, materialize

# Lookback windows, in days, for the order count features.
LOOKBACK_DAYS = (30, 90, 180)


def predict_repeat_purchase(
    dated_orders: DataFrame, cutoff: date, horizon: int = 90
) -> ModelResult:
    """Predict each customer's probability of ordering in the ``horizon`` days after ``cutoff``.

    Only customers with an order by the cutoff are scored. A logistic regression is trained on a
    snapshot from one horizon earlier, so its label window ends at the cutoff. The output column
    ``bought_again`` is the actual outcome and is used only for evaluation.
    """
    orders = dated_orders.select("cliente_id", "data_pedido").dropna()
    with ScratchSpace(orders.sparkSession) as scratch:
        train_cutoff = cutoff - timedelta(days=horizon)
        snapshots = scratch.materialize(
            _build_customer_snapshots(orders, [train_cutoff, cutoff], horizon)
        )
        training = snapshots.filter(F.col("as_of") == date_literal(train_cutoff))
        scoring = snapshots.filter(F.col("as_of") == date_literal(cutoff))
        output_cols = [
            "cliente_id",
            "pedidos",
            "recency_days",
            "probability",
            "bought_again",
        ]
        predictions = materialize(
            _with_probability(scoring, training).select(*output_cols), "repeat-purchase"
        )
    return ModelResult(predictions, _evaluate_predictions(predictions))


def _build_customer_snapshots(
    orders: DataFrame, as_of_dates: list[date], horizon: int
) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label per customer and as-of date."""
    age = F.datediff("as_of", "data_pedido")
    past_age = F.when(age >= 0, age)
    return (
        orders.withColumn("as_of", F.explode(F.array(*map(date_literal, as_of_dates))))
        .groupBy("as_of", "cliente_id")
        .agg(
            F.count(past_age).alias("pedidos"),
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            *(
                F.count_if(past_age < days).alias(f"orders_{days}d")
                for days in LOOKBACK_DAYS
            ),
            F.some(age.between(-horizon, -1)).alias("bought_again"),
        )
        .filter(F.col("pedidos") > 0)
    )


def _with_probability(scoring: DataFrame, training: DataFrame) -> DataFrame:
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        # A classifier needs both classes; fall back to the Laplace-smoothed base rate.
        return scoring.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    feature_cols = [
        "pedidos",
        "recency_days",
        "tenure_days",
        *(f"orders_{days}d" for days in LOOKBACK_DAYS),
    ]
    features = [F.log1p(name) for name in feature_cols]
    labelled = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    # Apply the coefficients as column expressions to keep scoring in whole-stage codegen.
    terms = (
        value * float(weight)
        for value, weight in zip(features, model.coefficients.toArray())
    )
    return scoring.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC (from probabilities rounded to four decimals) and calibration metrics."""
    positives = F.col("bought")
    negatives = F.col("stayed_away")
    buckets = predictions.groupBy(F.round("probability", 4).alias("level")).agg(
        F.count_if("bought_again").alias("bought"),
        F.count_if(~F.col("bought_again")).alias("stayed_away"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    num_customers = total(positives + negatives)
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return buckets.withColumn("outranked", negatives_below).agg(
        num_customers.alias("customers"),
        F.try_divide(F.sum(positives * F.col("outranked")), num_pairs).alias("auc"),
        F.try_divide(F.sum("expected"), num_customers).alias("mean_probability"),
        F.try_divide(F.sum(positives), num_customers).alias("share_bought_again"),
    )
