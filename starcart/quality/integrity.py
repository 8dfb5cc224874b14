"""Integrity checks for a loaded star schema, whose constraints are not enforced on write."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.numbers import total
from starcart.model.star import Star


def audit_integrity(star: Star) -> DataFrame:
    """Run seven integrity checks and return ``check_name``, ``checked`` and ``failed`` for each.

    For each dimension, ``repeated_*`` counts duplicated primary keys and ``orphan_*`` counts fact
    rows with a null or unmatched foreign key. ``unbalanced_amounts`` counts fact rows where gross
    does not equal discount plus net.
    """
    fact = star.fato_vendas
    checks = [
        _check_keys(
            "product", fact.select("produto_id"), star.dim_produtos.select("produto_id")
        ),
        _check_keys(
            "customer",
            fact.select("cliente_id"),
            star.dim_clientes.select("cliente_id"),
        ),
        _check_keys(
            "date", fact.select("data_pedido"), star.dim_calendario.select("data")
        ),
        _check_amount_balance(fact),
    ]
    return reduce(DataFrame.unionByName, checks)


def _check_keys(
    dimension_name: str, foreign_keys: DataFrame, primary_keys: DataFrame
) -> DataFrame:
    """Check uniqueness and referential integrity in one aggregation, avoiding join fan-out."""
    fact_keys = foreign_keys.toDF("key").withColumn("is_use", F.lit(True))
    dimension_keys = (
        primary_keys.toDF("key").dropna().withColumn("is_use", F.lit(False))
    )
    key_counts = (
        fact_keys.unionByName(dimension_keys)
        .groupBy("key")
        .agg(
            F.count_if("is_use").alias("uses"),
            F.count_if(~F.col("is_use")).alias("rows"),
        )
    )
    dimension_row_count = F.col("rows")
    duplicate_check = F.struct(
        F.lit(f"repeated_{dimension_name}").alias("check_name"),
        F.count_if(dimension_row_count > 0).alias("checked"),
        F.count_if(dimension_row_count > 1).alias("failed"),
    )
    orphan_check = F.struct(
        F.lit(f"orphan_{dimension_name}").alias("check_name"),
        total("uses").alias("checked"),
        total(F.when(dimension_row_count == 0, F.col("uses"))).alias("failed"),
    )
    return key_counts.agg(
        F.array(duplicate_check, orphan_check).alias("checks")
    ).select(F.inline("checks"))


def _check_amount_balance(fact: DataFrame) -> DataFrame:
    gross, discount, net = (
        F.rint(F.col(name) * 100)
        for name in ("valor_bruto", "valor_desconto", "valor_liquido")
    )
    is_unbalanced = gross != discount + net
    return fact.agg(
        F.lit("unbalanced_amounts").alias("check_name"),
        F.count(is_unbalanced).alias("checked"),
        F.count_if(is_unbalanced).alias("failed"),
    )
