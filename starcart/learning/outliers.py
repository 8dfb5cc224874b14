"""Detect outlier orders from the empirical tail probabilities of their features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.money import total_money
from starcart.functions.numbers import finite, percent
from starcart.learning import ModelResult
from starcart.operators.joins import lookup_join
from starcart.quality.rules import is_valid_line
from starcart.sources.scratch import materialize

# Features computed for each order.
FEATURES = (
    "line_count",
    "valor_bruto",
    "max_quantity",
    "max_price_gap_pct",
    "max_discount_pct",
    "min_discount_pct",
    "invalid_lines",
    "unpriced_lines",
)
# Counts of defective lines. They are scaled by a million so that a single defect is an outlier.
_DEFECT_FEATURES = ("invalid_lines", "unpriced_lines")
_DEFECT_SCALE = 1e6
# These features derive from the same column, so each scores only one tail (1 upper, -1 lower).
_TAIL_DIRECTION = {"max_discount_pct": 1, "min_discount_pct": -1}

# Log-scale histogram with four bins per doubling. Magnitudes above 2^50 go in the outermost bins.
_BINS_PER_DOUBLING = 4
_LAST_BIN = 200
_BINS = np.arange(-_LAST_BIN, _LAST_BIN + 1)


def score_orders(lines: DataFrame, products: DataFrame) -> ModelResult:
    """Return each order's features, outlier ``score`` and ``main_reason`` (null if the score is 0).

    The model is each feature's empirical distribution, as in Li et al., "ECOD" (2022). A value's
    surprisal is -log10 of its two-sided tail probability (twice the smaller tail), so 3 means one
    in a thousand. Empirical probabilities do not capture distance, so the probability is halved
    for each doubling spanned by empty bins between the value and the median. The score is the sum
    of the surprisals. The report holds the fitted model: the surprisal of each non-empty bin.
    """
    orders = materialize(_extract_order_features(lines, products), "order-signals")
    binned = orders.select(
        F.posexplode(F.array(*map(_bin_index, FEATURES))).alias("index", "bin")
    )
    counts = np.zeros((len(FEATURES), len(_BINS)))
    # Collects at most one row per feature and bin, regardless of the number of orders.
    for feature_idx, bin_idx, count in binned.groupBy("index", "bin").count().collect():
        counts[feature_idx, bin_idx] = count
    tables = np.array(
        [_compute_surprisal(name, row) for name, row in zip(FEATURES, counts)]
    )

    surprisals = [
        F.get(F.lit(table), _bin_index(name)) for table, name in zip(tables, FEATURES)
    ]
    top_feature_pos = F.array_position(
        F.array(*surprisals), F.greatest(*surprisals)
    ).cast("int")
    reason = F.when(
        F.col("score") > 0, F.element_at(F.lit(list(FEATURES)), top_feature_pos)
    )
    scored = orders.withColumn("score", sum(surprisals)).withColumn(
        "main_reason", reason
    )

    feature_idx, bin_idx = np.nonzero(counts)
    inner_edges = np.sign(_BINS) * (2 ** (np.abs(_BINS) / _BINS_PER_DOUBLING) - 1)
    report = {
        "signal": np.array(FEATURES)[feature_idx],
        "from_value": inner_edges[bin_idx]
        / np.array(list(map(_feature_scale, FEATURES)))[feature_idx],
        "surprise": tables[feature_idx, bin_idx],
    }
    return ModelResult(scored, lines.sparkSession.createDataFrame(pa.table(report)))


def _compute_surprisal(signal: str, counts: np.ndarray) -> np.ndarray:
    """Compute the surprisal of each bin in one feature's histogram."""
    at_most = counts.cumsum()
    at_least = counts[::-1].cumsum()[::-1]
    tail_prob = 2 * np.maximum(np.minimum(at_most, at_least), 1) / max(counts.sum(), 1)
    median_bin = np.searchsorted(at_most, counts.sum() / 2)
    empty_bins = np.cumsum(counts == 0)
    gap = np.abs(empty_bins - empty_bins[median_bin]) / _BINS_PER_DOUBLING
    in_scored_tail = _TAIL_DIRECTION.get(signal, 0) * (_BINS - _BINS[median_bin]) >= 0
    return in_scored_tail * np.log10(2**gap / np.minimum(tail_prob, 1))


def _extract_order_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines into one feature row per order, counting duplicate carts only once."""
    num_copies = F.count_if(F.col("line_no") == 1)
    price_gap = finite(F.abs(percent(F.col("preco_unit") - F.col("preco"), "preco")))

    def count_lines_per_copy(condition: Column) -> Column:
        return (F.count_if(condition) / num_copies).cast("long")

    return (
        lookup_join(lines, products.select("produto_id", "preco"), "produto_id", "left")
        .groupBy("pedido_id", "cliente_id", "data_pedido")
        .agg(
            F.max("line_no").cast("long").alias("line_count"),
            F.round(total_money("valor_bruto") / num_copies, 2).alias("valor_bruto"),
            F.max("quantidade").alias("max_quantity"),
            F.max(price_gap).alias("max_price_gap_pct"),
            F.max(finite("desconto_pct")).alias("max_discount_pct"),
            F.min(finite("desconto_pct")).alias("min_discount_pct"),
            count_lines_per_copy(~is_valid_line()).alias("invalid_lines"),
            count_lines_per_copy(F.col("valor_liquido").isNull()).alias(
                "unpriced_lines"
            ),
        )
    )


def _feature_scale(signal: str) -> float:
    return _DEFECT_SCALE if signal in _DEFECT_FEATURES else 1.0


def _bin_index(signal: str) -> Column:
    """Return the histogram bin index for a feature, treating null values as zero."""
    value = F.coalesce(F.col(signal) * _feature_scale(signal), F.lit(0.0))
    offset = F.least(
        F.floor(_BINS_PER_DOUBLING * F.log2(1 + F.abs(value))), F.lit(_LAST_BIN)
    )
    return (_LAST_BIN + F.signum(value) * offset).cast("int")
