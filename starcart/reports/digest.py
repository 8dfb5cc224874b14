"""Combine the seven reports into one table for tools that import a single result set."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGEST_COLUMN_TYPES = {
    "label": "string",
    "detail": "string",
    "amount": "double",
    "figure": "double",
}

# Each report's source columns, in the order of the four digest columns above.
_REPORT_COLUMN_MAPPING = {
    "monthly_revenue": ("ano_mes", None, "faturamento", None),
    "top_products": ("titulo", "categoria", "faturamento", "unidades"),
    "category_share": ("categoria", None, "faturamento", "pct_do_total"),
    "product_rank_in_category": ("titulo", "categoria", "faturamento", "posicao"),
    "revenue_moving_avg": ("ano_mes", None, "faturamento", "media_movel_3m"),
    "avg_ticket_by_age_band": ("faixa_etaria", None, "ticket_medio", "pedidos"),
    "orphan_orders": ("pedido_id", "cliente_id", "valor_pedido", None),
}


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the reports as ``report``, ``label``, ``detail``, ``amount`` and ``figure`` columns."""

    def to_digest_schema(name: str) -> DataFrame:
        digest_cols = (
            (F.col(source_col) if source_col else F.lit(None))
            .cast(data_type)
            .alias(target_col)
            for source_col, (target_col, data_type) in zip(
                _REPORT_COLUMN_MAPPING[name], _DIGEST_COLUMN_TYPES.items()
            )
        )
        return reports[name].select(F.lit(name).alias("report"), *digest_cols)

    return reduce(DataFrame.unionByName, map(to_digest_schema, reports))
