"""Streaming order jobs: sales line ingestion, business rule monitoring and cancellation alerts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.functions.dates import month_label
from starcart.functions.numbers import total
from starcart.model.events import CANCEL, CREATE, is_action, with_order_date
from starcart.model.sales import cart_value, build_priced_lines
from starcart.model.staging import explode_cart_lines
from starcart.operators.joins import lookup_join
from starcart.operators.merge import append_batch, merge_batch, refresh_summary
from starcart.quality.rules import line_flags
from starcart.schemas import (
    DATE,
    DOUBLE,
    FACT_SALES,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from starcart.sources.versioned import VersionedTable
from starcart.streaming.job import DeduplicatedEventJob


class FactIngest(DeduplicatedEventJob):
    """Appends each new order's priced lines exactly once, enriched with category and age band.

    Later updates to an order are ignored. Lines with unknown products or customers are retained.
    """

    LINE = record(
        record(event_id=LONG, line_no=INT),
        FACT_SALES,
        categoria=STRING,
        faixa_etaria=STRING,
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        products: DataFrame,
        customers: DataFrame,
    ) -> None:
        super().__init__(spark, job_dir)
        self.categories = products.select("produto_id", "categoria")
        self.bands = customers.select("cliente_id", "faixa_etaria")
        self.lines = VersionedTable(
            spark, f"{job_dir}/lines", self.LINE, month_label("data_pedido")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_order_date(stream_df.filter(is_action(CREATE)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = lookup_join(
            build_priced_lines(batch_df), self.bands, "cliente_id", "left"
        )
        append_batch(
            self.lines,
            lookup_join(enriched_df, self.categories, "produto_id", "left"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.lines.read()


class RuleViolationMonitor(DeduplicatedEventJob):
    """Maintains exact counts of events, lines and violations of the four rules per arrival date.

    The state for each date is one row of additive counts plus one row per orphan id, so an id that
    reappears in a later batch is not counted twice.
    """

    COUNTS = record(
        event_count=LONG, line_count=LONG, bad_quantity=LONG, bad_price=LONG
    )
    TALLY_KEY = record(data=DATE, cliente_id=LONG, produto_id=LONG)
    DAY = record(record(data=DATE), COUNTS, orphan_customers=LONG, orphan_products=LONG)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        products: DataFrame,
        customers: DataFrame,
    ) -> None:
        super().__init__(spark, job_dir)
        self.dimensions = {"cliente_id": customers, "produto_id": products}
        counts_schema = record(self.TALLY_KEY, self.COUNTS)
        self.tallies = VersionedTable(
            spark, f"{job_dir}/tallies", counts_schema, F.col("data")
        )
        self.days = VersionedTable(spark, f"{job_dir}/days", self.DAY, F.col("data"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("data", F.col("receivedAt").cast("date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(self.tallies, self._tally(batch_df), batch_id, self._add)
        refresh_summary(self.days, self.tallies, self._summarize)

    def result(self) -> DataFrame:
        return self.days.read()

    def _tally(self, events_df: DataFrame) -> DataFrame:
        lines_df = explode_cart_lines(events_df)
        violation_counts = (
            F.count_if(flag).alias(name) for name, flag in line_flags().items()
        )
        partial_dfs = [
            lines_df.groupBy("data").agg(
                F.count("*").alias("line_count"), *violation_counts
            )
        ]
        for key, dim_df in self.dimensions.items():
            foreign_keys_df = lines_df.select("data", key).dropna(subset=key).distinct()
            partial_dfs.append(
                foreign_keys_df.join(dim_df.select(key), key, "left_anti")
            )
        counts_df = events_df.groupBy("data").agg(F.count("*").alias("event_count"))
        for partial_df in partial_dfs:
            counts_df = counts_df.unionByName(partial_df, allowMissingColumns=True)
        return counts_df

    def _add(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = (total(name).alias(name) for name in self.COUNTS.names)
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*self.TALLY_KEY.names)
            .agg(*sums)
        )

    def _summarize(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("data").agg(
            *(total(name).alias(name) for name in self.COUNTS.names),
            F.count("cliente_id").alias("orphan_customers"),
            F.count("produto_id").alias("orphan_products"),
        )


class QuickCancellationAlerts(DeduplicatedEventJob):
    """Appends an alert for each create/cancel pair of a cart received at most ``max_gap`` apart.

    The events can arrive in either order and in any batch, so both are stored. They are bucketed
    into time slots of at least ``max_gap``, and each is joined only to events for the same cart in
    its own slot and the two adjacent slots.
    """

    EVENT = record(
        record(event_id=LONG, id=LONG, action=STRING, receivedAt=TIMESTAMP, slot=LONG),
        record(cliente_id=LONG, valor_pedido=DOUBLE),
    )
    ALERT = record(
        create_event_id=LONG,
        cancel_event_id=LONG,
        pedido_id=LONG,
        cliente_id=LONG,
        seconds_between=DOUBLE,
        valor_pedido=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        max_gap: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, job_dir)
        self.within = max_gap
        alert_schema = record(self.ALERT, ano_mes=STRING)
        self.alerts = VersionedTable(
            spark, f"{job_dir}/alerts", alert_schema, F.col("ano_mes")
        )
        self.events = VersionedTable(
            spark, f"{job_dir}/events", self.EVENT, F.col("slot")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        epoch = F.lit("1970-01-01").cast(TIMESTAMP)
        epoch_hours = F.timestamp_diff("HOUR", epoch, F.col("receivedAt"))
        derived_cols = {
            "slot": F.floor(
                epoch_hours / max(math.ceil(self.within / timedelta(hours=1)), 1)
            ),
            "cliente_id": F.col("userId"),
            "valor_pedido": cart_value(),
        }
        events_df = stream_df.filter(is_action(CREATE) | is_action(CANCEL))
        return events_df.withColumns(derived_cols).select(*self.EVENT.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = F.col("slot")
        new_event = F.col("own")
        matched_event = F.col("other")
        candidate_slots = F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
        opposite_action = (
            F.when(is_action(CREATE), CANCEL).otherwise(CREATE).alias("action")
        )
        probe_df = batch_df.select(
            "id", candidate_slots, opposite_action, F.struct("*").alias("own")
        )
        existing_df = self.events.read(
            probe_df.agg(F.collect_set(self.events.partition)).first()[0]
        )
        # Match pairs within the batch from the create side only, to avoid duplicate alerts.
        candidates_df = batch_df.filter(is_action(CANCEL)).unionByName(existing_df)
        join_keys = ["id", "slot", "action"]
        is_create = new_event["action"] == CREATE
        pairs_df = lookup_join(
            probe_df,
            candidates_df.select(*join_keys, F.struct("*").alias("other")),
            join_keys,
        ).select(
            F.when(is_create, new_event).otherwise(matched_event).alias("create"),
            F.when(is_create, matched_event).otherwise(new_event).alias("cancel"),
        )
        gap = F.col("cancel.receivedAt") - F.col("create.receivedAt")
        alerts_df = pairs_df.filter(F.abs(gap) <= F.lit(self.within)).select(
            F.col("create.event_id").alias("create_event_id"),
            F.col("cancel.event_id").alias("cancel_event_id"),
            F.col("create.id").alias("pedido_id"),
            "create.cliente_id",
            gap.cast("decimal(20,6)").cast("double").alias("seconds_between"),
            "create.valor_pedido",
            month_label(F.col("create.receivedAt").cast("date")).alias("ano_mes"),
        )
        append_batch(self.alerts, alerts_df, batch_id)
        append_batch(self.events, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*self.ALERT.names)
