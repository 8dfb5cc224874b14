"""Streaming revenue aggregates. Windows are never finalized, so late orders still update them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcart.functions.dates import month_label
from starcart.functions.money import total_money
from starcart.functions.numbers import percent, total
from starcart.model.events import (
    CANCEL,
    get_latest_cart_events,
    is_action,
    is_placed_order,
    with_order_date,
)
from starcart.model.sales import cart_value, build_priced_lines
from starcart.model.staging import line_count
from starcart.operators.merge import (
    ChangeLog,
    merge_batch,
    refresh_summary,
    read_rows_for_batch,
)
from starcart.operators.top import top_n_per_group
from starcart.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, record
from starcart.sources.scratch import ScratchSpace
from starcart.sources.versioned import VersionedTable, id_ranges
from starcart.streaming.job import DeduplicatedEventJob, StreamingJob


class HourlyRevenue(DeduplicatedEventJob):
    """Aggregates new orders, units, net revenue and average order value per clock hour."""

    HOUR = record(
        hour_start=TIMESTAMP,
        pedidos=LONG,
        unidades=LONG,
        faturamento=DOUBLE,
        ticket_medio=DOUBLE,
    )

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        month = month_label(F.col("hour_start").cast("date"))
        self.hours = VersionedTable(spark, f"{job_dir}/hours", self.HOUR, month)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _select_placed_orders(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = build_priced_lines(batch_df).select(
            F.window("orderedAt", "1 hour")["start"].alias("hour_start"),
            (F.col("line_no") == 1).cast("long").alias("pedidos"),
            F.col("quantidade").alias("unidades"),
            F.col("valor_liquido").alias("faturamento"),
        )
        merge_batch(self.hours, self._per_hour(lines_df), batch_id, self._add)

    def result(self) -> DataFrame:
        return self.hours.read()

    def _add(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return self._per_hour(existing_df.unionByName(updates_df))

    @staticmethod
    def _per_hour(df: DataFrame) -> DataFrame:
        counts = (total(name).alias(name) for name in ("pedidos", "unidades"))
        revenue = total_money("faturamento").alias("faturamento")
        hourly_df = df.groupBy("hour_start").agg(*counts, revenue)
        return hourly_df.withColumn(
            "ticket_medio", F.col("faturamento") / F.col("pedidos")
        )


class CategoryShare(DeduplicatedEventJob):
    """Computes category shares of new-order revenue over 24-hour windows with a six-hour slide."""

    SHARE = record(
        window_start=TIMESTAMP,
        categoria=STRING,
        faturamento=DOUBLE,
        pct_do_total=DOUBLE,
    )

    def __init__(self, spark: SparkSession, job_dir: str, products: DataFrame) -> None:
        super().__init__(spark, job_dir)
        self.categories = products.select("produto_id", "categoria")
        month = month_label(F.col("window_start").cast("date"))
        self.shares = VersionedTable(spark, f"{job_dir}/shares", self.SHARE, month)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _select_placed_orders(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into six-hour buckets so only the totals fan out to four sliding windows.
        updates_df = (
            build_priced_lines(batch_df)
            .groupBy(
                "produto_id", F.window("orderedAt", "6 hours")["start"].alias("slot")
            )
            .agg(total_money("valor_liquido").alias("faturamento"))
            .join(self.categories, "produto_id")
            .withColumn(
                "window_start", F.window("slot", "24 hours", "6 hours")["start"]
            )
        )
        merge_batch(self.shares, self._per_window(updates_df), batch_id, self._add)

    def result(self) -> DataFrame:
        return self.shares.read()

    def _add(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        totals_df = self._per_window(
            existing_df.unionByName(updates_df, allowMissingColumns=True)
        )
        window_total = total_money("faturamento", Window.partitionBy("window_start"))
        return totals_df.withColumn(
            "pct_do_total", percent("faturamento", window_total)
        )

    @staticmethod
    def _per_window(df: DataFrame) -> DataFrame:
        revenue = total_money("faturamento").alias("faturamento")
        return df.groupBy("window_start", "categoria").agg(revenue)


class DailyTopProducts(DeduplicatedEventJob):
    """Ranks each day's top catalog products by net revenue, refreshing after every batch.

    Daily totals are stored for all products, because a late order can move any into the top N.
    """

    TOTAL = record(data=DATE, produto_id=LONG, faturamento=DOUBLE, unidades=LONG)
    LEADER = record(
        record(data=DATE, posicao=LONG, produto_id=LONG, titulo=STRING), TOTAL
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, products: DataFrame, count: int = 10
    ) -> None:
        super().__init__(spark, job_dir)
        self.titles = products.select("produto_id", "titulo")
        self.count = count
        self.totals = VersionedTable(
            spark, f"{job_dir}/totals", self.TOTAL, F.col("data")
        )
        self.leaders = VersionedTable(
            spark, f"{job_dir}/leaders", self.LEADER, F.col("data")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_order_date(_select_placed_orders(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = build_priced_lines(batch_df).withColumnsRenamed(
            {
                "data_pedido": "data",
                "valor_liquido": "faturamento",
                "quantidade": "unidades",
            }
        )
        merge_batch(self.totals, self._per_product(lines_df), batch_id, self._add)
        refresh_summary(self.leaders, self.totals, self._rank)

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _add(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return self._per_product(existing_df.unionByName(updates_df))

    def _rank(self, totals_df: DataFrame) -> DataFrame:
        order_by = [F.desc("faturamento"), "produto_id"]
        catalog_totals_df = totals_df.join(self.titles, "produto_id")
        return top_n_per_group(
            catalog_totals_df, ["data"], order_by, self.count, "posicao"
        )

    @staticmethod
    def _per_product(df: DataFrame) -> DataFrame:
        return df.groupBy("data", "produto_id").agg(
            total_money("faturamento").alias("faturamento"),
            total("unidades").alias("unidades"),
        )


class CorrectedRevenue(StreamingJob):
    """Aggregates daily orders, cancellations and revenue from the latest version of each cart.

    A change log records the metrics of every accepted version. A newer version retracts the
    previous version's metrics and adds its own, so corrections do not rewrite stored carts. The
    log is partitioned by cart id range, and each batch reads only the affected partitions.
    """

    FIGURES = record(pedidos=LONG, cancelled=LONG, faturamento=DOUBLE)
    VERSION = record(record(id=LONG, event_id=LONG, data=DATE), FIGURES)
    DAY = record(record(data=DATE), FIGURES, carts=LONG)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        partition_expr = id_ranges("id", bits=22)
        self.versions = VersionedTable(
            spark, f"{job_dir}/cart_log", self.VERSION, partition_expr
        )
        self.log = ChangeLog(self.versions, ["id"], ["event_id"])
        self.days = VersionedTable(
            spark, f"{job_dir}/days", self.DAY, month_label("data")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_active = ~is_action(CANCEL)
        return stream_df.select(
            "id",
            "event_id",
            F.col("orderedAt").cast("date").alias("data"),
            (is_active & (line_count() > 0)).cast("long").alias("pedidos"),
            (~is_active).cast("long").alias("cancelled"),
            F.when(is_active, cart_value()).otherwise(0.0).alias("faturamento"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.versions.has_reached(batch_id):
            return
        with ScratchSpace(self.spark) as scratch:
            incoming_df, existing_df = read_rows_for_batch(
                self.versions, get_latest_cart_events(batch_df), "id", scratch
            )
            current_df = self.log.latest(existing_df)
            joined_df = incoming_df.join(
                current_df.select("id", F.struct("*").alias("held")), "id", "left"
            )
            is_newer = F.col("held").isNull() | (
                F.col("event_id") > F.col("held.event_id")
            )
            accepted_df = scratch.materialize(joined_df.filter(is_newer))
            superseded_df = accepted_df.filter(F.col("held").isNotNull()).select(
                "held.*"
            )
            deltas_df = self._add(
                self._signed(accepted_df, 1), self._signed(superseded_df, -1)
            )
            # Commit the change log last so that a retried batch computes the same deltas.
            merge_batch(self.days, deltas_df, batch_id, self._add)
            self.log.append(accepted_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read().filter(F.col("carts") > 0).drop("carts")

    def _signed(self, versions_df: DataFrame, sign: int) -> DataFrame:
        signed_metrics = (
            (sign * F.col(name)).alias(name) for name in self.FIGURES.names
        )
        return versions_df.select("data", *signed_metrics, F.lit(sign).alias("carts"))

    @staticmethod
    def _add(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        counts = (total(name).alias(name) for name in ("pedidos", "cancelled", "carts"))
        revenue = total_money("faturamento").alias("faturamento")
        return left_df.unionByName(right_df).groupBy("data").agg(*counts, revenue)


def _select_placed_orders(stream_df: DataFrame) -> DataFrame:
    return stream_df.filter(is_placed_order()).select(
        *DeduplicatedEventJob.SEEN.names, "orderedAt", "products"
    )
