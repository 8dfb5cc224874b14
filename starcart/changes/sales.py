"""Incremental maintenance of the sales fact table from order change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.functions.dates import month_label
from starcart.functions.money import total_money
from starcart.functions.numbers import total
from starcart.model.events import (
    CANCEL,
    get_latest_cart_events,
    is_action,
    with_order_date,
)
from starcart.model.sales import build_priced_lines
from starcart.model.staging import line_count
from starcart.operators.merge import upsert_if_newer, refresh_summary
from starcart.schemas import BOOLEAN, DOUBLE, FACT_SALES, LONG, STRING, record
from starcart.sources.versioned import VersionedTable

_STORED_LINE_SCHEMA = record(FACT_SALES, event_id=LONG, removed=BOOLEAN)
_MONTHLY_SALES_SCHEMA = record(ano_mes=STRING, line_count=LONG, faturamento=DOUBLE)


class SalesStore:
    """The sales fact and monthly revenue tables, stored in ``folder`` and partitioned by month.

    Each line records its source event ID. A cart with no remaining lines gets a tombstone in a
    separate partition, so that an older event cannot reinsert it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partition = F.when(F.col("removed"), "removed").otherwise(
            month_label("data_pedido")
        )
        self.lines = VersionedTable(
            spark, f"{folder}/fato_vendas", _STORED_LINE_SCHEMA, partition
        )
        self.months = VersionedTable(
            spark, f"{folder}/monthly", _MONTHLY_SALES_SCHEMA, F.col("ano_mes")
        )

    def initialize(self, fact: DataFrame) -> None:
        """Write the initial fact rows unless the table is already initialized."""
        self.lines.initialize(
            fact.withColumns({"event_id": F.lit(None), "removed": F.lit(False)})
        )

    def merge(self, events: DataFrame) -> None:
        """Apply cart events. Batches may be replayed or arrive out of order.

        A cart's latest event replaces all its lines; a cancellation or an empty cart deletes them.
        """
        latest_events = get_latest_cart_events(events).withColumnRenamed(
            "id", "pedido_id"
        )
        upsert_if_newer(
            self.lines, latest_events, "pedido_id", ["event_id"], _build_stored_lines
        )

    def fact(self) -> DataFrame:
        """Return the current sales fact table."""
        return self.lines.read().filter(~F.col("removed")).select(*FACT_SALES.names)

    def refresh_months(self) -> None:
        """Refresh the monthly revenue table, reading only the changed partitions."""
        refresh_summary(self.months, self.lines, _aggregate_monthly_sales)

    def month_changes(self, since_version: int = 1) -> DataFrame:
        """Compare monthly totals at ``since_version`` with current ones; flag rewritten months."""
        old_totals = self.months.read(version=since_version).toDF(
            "ano_mes", "old_lines", "old_revenue"
        )
        new_totals = self.months.read().withColumnRenamed("line_count", "new_lines")
        return (
            old_totals.unionByName(new_totals, allowMissingColumns=True)
            .groupBy("ano_mes")
            .agg(
                *(total(name).alias(name) for name in ("old_lines", "new_lines")),
                *(
                    total_money(name).alias(name)
                    for name in ("old_revenue", "faturamento")
                ),
            )
            .withColumn(
                "rewritten",
                self.months.partition.isin(self.months.changed_since(since_version)),
            )
        )


def _build_stored_lines(events: DataFrame) -> DataFrame:
    """Build each event's priced lines, or a single tombstone if the cart is cancelled or empty."""
    is_removed = is_action(CANCEL) | (line_count() == 0)
    line_items = F.when(is_removed, F.array(F.lit(None))).otherwise(F.col("products"))
    flagged_events = with_order_date(events).withColumns(
        {"removed": is_removed, "products": line_items}
    )
    return build_priced_lines(flagged_events)


def _aggregate_monthly_sales(stored: DataFrame) -> DataFrame:
    return (
        stored.filter(~F.col("removed"))
        .groupBy(month_label("data_pedido").alias("ano_mes"))
        .agg(
            F.count("*").alias("line_count"),
            total_money("valor_liquido").alias("faturamento"),
        )
    )
