"""Reconcile report totals, which differ because each report excludes different lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.money import total_money
from starcart.operators.joins import flag_matched_keys
from starcart.quality.rules import is_valid_line


def compute_report_coverage(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate lines, orders and revenue by date presence, validity and dimension matches.

    Dated rows sum to the monthly report, rows with a known product to the category report and
    all rows to the sales summary. All lines of an order must have the same customer.
    """
    flagged = flag_matched_keys(
        fact, products, "produto_id", "known_product"
    ).withColumns({"dated": F.col("data_pedido").isNotNull(), "valid": is_valid_line()})
    per_customer = flagged.groupBy("cliente_id", "dated", "known_product", "valid").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("valor_liquido").isNull()).alias("unpriced_lines"),
        F.count_distinct("pedido_id").alias("pedidos"),
        total_money("valor_liquido").alias("faturamento"),
    )
    return (
        flag_matched_keys(per_customer, customers, "cliente_id", "known_customer")
        .groupBy("dated", "known_product", "known_customer", "valid")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "unpriced_lines", "pedidos")
            ),
            total_money("faturamento").alias("faturamento"),
        )
    )
