"""Duplicate detection and source total reconciliation for raw carts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.money import from_cents, to_cents
from starcart.functions.numbers import is_finite, total
from starcart.model.sales import cart_value, build_priced_lines
from starcart.model.staging import line_count

# The source rounds its discounted total to whole units, so it may be off by this many cents.
NET_TOLERANCE_CENTS = 100


def dedupe_carts(carts: DataFrame) -> DataFrame:
    """Deduplicate carts by id and count the ``copies`` received. Duplicates must be identical."""
    value_cols = [
        F.any_value(name).alias(name) for name in carts.columns if name != "id"
    ]
    return carts.groupBy("id").agg(*value_cols, F.count("*").alias("copies"))


def find_duplicate_carts(deduped: DataFrame) -> DataFrame:
    """Return duplicated carts from :func:`dedupe_carts`, with the revenue they overstate."""
    duplicates = deduped.filter(F.col("copies") > 1).select(
        F.col("id").alias("pedido_id"),
        F.col("userId").alias("cliente_id"),
        "copies",
        line_count().cast("long").alias("line_count"),
        cart_value().alias("valor_pedido"),
    )
    overstated_cents = to_cents("valor_pedido") * (F.col("copies") - 1)
    return duplicates.withColumn("overstated", from_cents(overstated_cents))


def reconcile_totals(carts: DataFrame) -> DataFrame:
    """Return one row per cart whose source totals do not match the recomputed amounts.

    ``verdict`` is ``incomplete`` if a source total or a line's net amount is missing. Otherwise it
    is ``gross_differs``, or ``net_differs`` if only the net is off by more than the tolerance.
    """
    is_complete = (
        F.col("all_priced") & is_finite("total") & is_finite("discountedTotal")
    )
    # Source totals can be any double, so their cents are not cast to integers.
    gross_diff = F.rint(F.col("total") * 100) - F.col("gross")
    net_diff = F.rint(F.col("discountedTotal") * 100) - F.col("net")
    status = (
        F.when(~is_complete, "incomplete")
        .when(gross_diff != 0, "gross_differs")
        .when(F.abs(net_diff) > NET_TOLERANCE_CENTS, "net_differs")
    )
    reconciliation = _recompute_totals(carts).select(
        "pedido_id",
        from_cents("gross").alias("valor_bruto"),
        from_cents("net").alias("valor_liquido"),
        F.col("total").alias("source_gross"),
        F.col("discountedTotal").alias("source_net"),
        status.alias("verdict"),
    )
    return reconciliation.filter(F.col("verdict").isNotNull())


def _recompute_totals(carts: DataFrame) -> DataFrame:
    """Return each cart's source totals with the ``gross`` and ``net`` cents of a single copy."""
    is_line = F.col("line_no").isNotNull()
    copy_count = F.count_if(~is_line | (F.col("line_no") == 1))

    def sum_cents_per_copy(amount_col: str) -> Column:
        return F.call_function("div", total(to_cents(amount_col)), copy_count)

    return (
        build_priced_lines(carts, keep_empty=True)
        .groupBy("pedido_id")
        .agg(
            *(F.any_value(name).alias(name) for name in ("total", "discountedTotal")),
            sum_cents_per_copy("valor_bruto").alias("gross"),
            sum_cents_per_copy("valor_liquido").alias("net"),
            F.every(~is_line | F.col("valor_liquido").isNotNull()).alias("all_priced"),
        )
    )
