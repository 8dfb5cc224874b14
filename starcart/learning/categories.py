"""Product text classification, to impute missing categories and detect mislabelled products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions.text import match_key
from starcart.learning import ModelResult
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import ScratchSpace, materialize

# A feature present in every product. Its counts equal the class sizes, so it encodes the prior.
_BIAS_FEATURE = "any"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def predict_categories(products: DataFrame, smoothing: float = 50.0) -> ModelResult:
    """Return each product's ``label``, ``predicted`` label and prediction ``confidence``.

    Uses Naive Bayes on title and ``description`` tokens, brand and price band. The model is a table
    of counts, so subtracting a product's own counts excludes it from training exactly: every
    prediction is held out, and the report gives leave-one-out accuracy. A feature must occur in
    about ``smoothing`` products to have as much weight as the prior.
    """
    labelled = products.withColumn("label", match_key("categoria"))
    candidate = F.col("label").alias("candidate")
    with ScratchSpace(products.sparkSession) as scratch:
        features = scratch.materialize(_extract_features(labelled))
        class_sizes, metrics = scratch.measure(
            labelled.dropna(subset="label")
            .groupBy(candidate)
            .agg(F.count("*").alias("size")),
            products=F.sum("size"),
        )
        feature_counts = (
            features.dropna(subset="label").groupBy("clue", candidate).count()
        )
        model = scratch.materialize(
            lookup_join(feature_counts, class_sizes, "candidate")
        )
        predictions = _select_top_predictions(
            _score_leave_one_out(features, model, metrics.products, smoothing)
        )
        joined = labelled.select("produto_id", "label").join(
            predictions, "produto_id", "left"
        )
        results = materialize(joined, "categories")
    is_correct = F.when(
        F.col("label").isNotNull(), F.col("label").eqNullSafe(F.col("predicted"))
    )
    accuracy = F.avg(is_correct.cast("int")).alias("accuracy")
    return ModelResult(
        results, results.agg(F.count("label").alias("labelled"), accuracy)
    )


def _extract_features(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct feature (``clue``): a field-prefixed token or value."""

    def tokenize(column_name: str) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(F.lower(column_name), F.lit(_WORD_PATTERN), 0)
        )

    fields = {
        _BIAS_FEATURE: F.lit([""]),
        "title:": tokenize("titulo"),
        "description:": tokenize("description"),
        "brand:": F.array("marca"),
        "price:": F.array("faixa_preco"),
    }
    values_by_field = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return (
        products.select(
            "produto_id", "label", F.explode(values_by_field).alias("field", "values")
        )
        .withColumn("value", F.explode("values"))
        .select("produto_id", "label", F.concat("field", "value").alias("clue"))
    )


def _score_leave_one_out(
    features: DataFrame, model: DataFrame, labelled_count: int | None, smoothing: float
) -> DataFrame:
    """Compute the leave-one-out log ``score`` for each product and ``candidate`` label."""
    own_count = F.col("label").eqNullSafe(F.col("candidate")).cast("int")
    training_count = F.lit(labelled_count) - F.col("label").isNotNull().cast("int")
    prior = (F.col("size") - own_count) / training_count
    # Terms that are constant across a product's candidates are omitted, so unseen pairs add 0.
    log_likelihood = F.log1p((F.col("count") - own_count) / (smoothing * prior))
    term = F.when(F.col("clue") == _BIAS_FEATURE, F.log(prior)).otherwise(
        log_likelihood
    )
    return (
        lookup_join(features, model, "clue")
        .filter(F.col("size") > own_count)
        .groupBy("produto_id", "candidate")
        # Round so that floating-point summation order does not break ties.
        .agg(F.round(F.sum(term), 9).alias("score"))
    )


def _select_top_predictions(scores: DataFrame) -> DataFrame:
    relative_odds = F.exp(
        F.col("score") - F.max("score").over(Window.partitionBy("produto_id"))
    )
    return (
        scores.withColumn("odds", relative_odds)
        .groupBy("produto_id")
        .agg(
            F.min(F.when(F.col("odds") == 1, F.col("candidate"))).alias("predicted"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
