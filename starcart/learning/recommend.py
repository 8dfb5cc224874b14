"""Recommend products based on each customer's category affinity.

A purchase is modelled as two choices: a category, by customer affinity, and a product within it,
by popularity. Affinity is the customer's category counts smoothed towards the global category
distribution. The smoothing strength is estimated from the variation between customers.

Product ranking within a category is the same for all customers, so a customer's top products are
near the top of either the overall best-seller list or the lists of categories they bought from.
This gives the exact top N without scoring every customer against the whole catalog.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions.dates import date_literal
from starcart.functions.text import match_key
from starcart.learning import ModelResult
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import running_sum, with_running_aggregates
from starcart.operators.top import top_n_per_group
from starcart.sources.scratch import ScratchSpace, materialize

# Key of the overall best-seller list. Category keys are lowercase, so they cannot collide with it.
_OVERALL = "ALL"
# Lists are scanned in pages to avoid skew: a customer who bought most of a list spans many tasks.
_PAGE_SIZE = 1_024
# Bounds on category loyalty, the correlation between the categories of a customer's purchases.
_MIN_LOYALTY, _MAX_LOYALTY = 0.001, 0.9


def recommend_products(
    dated_lines: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_n: int = 10,
    smoothing: float | None = None,
) -> ModelResult:
    """Recommend the ``top_n`` most likely products to each customer with a purchase by ``cutoff``.

    Candidates are products that only other customers had bought by then. ``smoothing`` is the
    weight of the global category prior, as a pseudo-count of purchases; None estimates it.
    The report counts hits (recommendations purchased after the cutoff) and distinct recommended
    products, for both the model and a popularity baseline.
    """
    category_key = F.coalesce(match_key("categoria"), F.lit("")).alias("shelf")
    first_purchases = (
        dated_lines.filter(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id", "produto_id")
        .agg((F.min("data_pedido") <= date_literal(cutoff)).alias("by_cutoff"))
    )
    with_category = lookup_join(
        first_purchases, products.select("produto_id", category_key), "produto_id"
    )
    with ScratchSpace(products.sparkSession) as scratch:
        purchases = scratch.materialize(with_category)
        training = purchases.filter("by_cutoff")
        holdout = purchases.filter(~F.col("by_cutoff"))
        candidates = scratch.materialize(
            _score_candidates(training, top_n, smoothing, scratch)
        )

        def select_top_products(metric: str) -> DataFrame:
            order_by = [F.desc(metric), "produto_id"]
            ranked = top_n_per_group(
                candidates, ["cliente_id"], order_by, top_n, "posicao"
            )
            return ranked.select("cliente_id", "posicao", "produto_id", "score")

        recommendations = materialize(select_top_products("score"), "recommendations")
        baseline = _count_hits(select_top_products("buyers"), holdout, "baseline")
        report = _count_hits(recommendations, holdout, "model").unionByName(baseline)
        return ModelResult(
            recommendations, materialize(report, "recommendation-report")
        )


def _score_candidates(
    purchases: DataFrame, top_n: int, smoothing: float | None, scratch: ScratchSpace
) -> DataFrame:
    """Return each customer's unpurchased candidates with their ``score`` and number of ``buyers``.

    The candidates include the customer's ``top_n`` products by either metric.
    """
    popularity, totals = scratch.measure(
        purchases.groupBy("produto_id", "shelf").agg(F.count("*").alias("buyers")),
        purchases=F.sum("buyers"),
    )
    total_purchases = F.lit(totals.purchases)
    prior = popularity.groupBy("shelf").agg(
        (F.sum("buyers") / total_purchases).alias("shop_share")
    )
    rankings = scratch.materialize(_rank_best_sellers(popularity, scratch))
    # This depth covers enough unpurchased products, wherever the customer's purchases rank.
    scans = _build_customer_list_scans(purchases, prior, smoothing, scratch).withColumn(
        "depth", F.col("owned") + top_n
    )

    # The score at the last rank of any scan is therefore a lower bound for the customer's top N.
    raw_score = F.col("boost") * F.col("buyers")
    buyers_at_depth = rankings.select("list", F.col("place").alias("depth"), "buyers")
    bounded_scans = (
        lookup_join(scans, buyers_at_depth, ["depth", "list"], "left")
        .withColumn("needed", F.max(raw_score).over(Window.partitionBy("cliente_id")))
        .drop("buyers")
    )
    is_candidate = (F.col("list") == _OVERALL) | (
        raw_score >= F.coalesce("needed", F.lit(0.0))
    )
    return (
        lookup_join(_explode_ranks(bounded_scans), rankings, ["place", "list"])
        .filter(is_candidate)
        .groupBy("cliente_id", "produto_id")
        .agg(
            F.max("buyers").alias("buyers"),
            (F.max(raw_score) / total_purchases).alias("score"),
        )
        .join(purchases, ["cliente_id", "produto_id"], "left_anti")
    )


def _rank_best_sellers(popularity: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each product's rank (``place``) in its category ``list`` and in the overall list."""
    list_key = F.explode(F.array("shelf", F.lit(_OVERALL)))
    return with_running_aggregates(
        popularity.withColumn("list", list_key).drop("shelf"),
        ["list"],
        [F.desc("buyers"), "produto_id"],
        scratch,
        place=running_sum(F.lit(1)),
    )


def _build_customer_list_scans(
    purchases: DataFrame,
    prior: DataFrame,
    smoothing: float | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the purchase count (``owned``) and affinity ``boost`` per customer and ``list``."""
    counts = purchases.groupBy("cliente_id", "shelf").agg(F.count("*").alias("owned"))
    # A customer has at most one row per category.
    with_totals = counts.withColumn(
        "owned_in_all", F.sum("owned").over(Window.partitionBy("cliente_id"))
    )
    affinities = scratch.materialize(lookup_join(with_totals, prior, "shelf"))
    if smoothing is None:
        smoothing = _estimate_smoothing(affinities, prior)

    def compute_boost(evidence: Column) -> Column:
        return ((smoothing + evidence) / (smoothing + F.col("owned_in_all"))).alias(
            "boost"
        )

    boost = compute_boost(F.col("owned") / F.col("shop_share"))
    category_scans = affinities.select(
        "cliente_id", F.col("shelf").alias("list"), "owned", boost
    )
    overall_scans = affinities.select(
        "cliente_id", F.lit(_OVERALL), "owned_in_all", compute_boost(F.lit(0))
    )
    return category_scans.union(overall_scans.distinct())


def _estimate_smoothing(affinities: DataFrame, prior: DataFrame) -> float:
    """Estimate the concentration of the Dirichlet prior on affinities by the method of moments.

    Compares how often two purchases by one customer share a category with the chance rate.
    """
    count = F.col("owned").cast("double")
    total = F.col("owned_in_all").cast("double")
    agreement_sum = F.sum(count * (count - 1) / (total * (total - 1)))
    num_customers = F.sum(count / total)
    agreement = (
        affinities.filter(total > 1).agg(agreement_sum / num_customers).first()[0]
    )
    chance_agreement = prior.agg(F.sum(F.col("shop_share") ** 2)).first()[0]
    is_estimable = agreement is not None and chance_agreement < 1
    loyalty = (
        (agreement - chance_agreement) / (1 - chance_agreement) if is_estimable else 0.0
    )
    return 1 / min(max(loyalty, _MIN_LOYALTY), _MAX_LOYALTY) - 1


def _explode_ranks(scans: DataFrame) -> DataFrame:
    """Explode each scan into one row per rank (``place``) from 1 to its ``depth``."""
    depth = F.col("depth")
    page_start = F.explode(F.sequence(F.lit(1), depth, F.lit(_PAGE_SIZE)))
    pages = scans.withColumn("first", page_start).repartition("cliente_id", "first")
    page_end = F.least(depth, F.col("first") + _PAGE_SIZE - 1)
    return pages.withColumn("place", F.explode(F.sequence("first", page_end)))


def _count_hits(
    recommendations: DataFrame, holdout: DataFrame, method: str
) -> DataFrame:
    outcomes = recommendations.join(holdout, ["cliente_id", "produto_id"], "left")
    return outcomes.agg(
        F.lit(method).alias("method"),
        F.count("by_cutoff").alias("hits"),
        F.count_distinct("produto_id").alias("different_products"),
    )
