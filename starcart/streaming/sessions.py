"""Order sessionization with support for late-arriving data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName
from starcart.functions.money import total_money
from starcart.model.events import is_placed_order
from starcart.model.sales import cart_value
from starcart.schemas import DOUBLE, LONG, TIMESTAMP, record
from starcart.sources.scratch import ScratchSpace
from starcart.sources.versioned import PARTITION, VersionedTable
from starcart.streaming.job import DeduplicatedEventJob


class ShoppingSessions(DeduplicatedEventJob):
    """Groups each customer's new orders into sessions with an inactivity timeout of ``gap``.

    Spark's session windows require a watermark, which would drop late orders. This job merges each
    batch with the stored sessions instead, so a late order can extend a session or merge two.
    Orders are pre-aggregated into tumbling windows of length ``gap``, which limits even the
    busiest customer to a few rows per day.
    """

    SESSION = record(
        cliente_id=LONG,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        cart_count=LONG,
        faturamento=DOUBLE,
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, job_dir)
        self.gap = gap
        end_date = F.col("ended_at").cast("date")
        self.sessions = VersionedTable(
            spark, f"{job_dir}/sessions", self.SESSION, end_date
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_placed_order() & F.col("userId").isNotNull()).select(
            *self.SEEN.names,
            F.col("userId").alias("cliente_id"),
            F.col("orderedAt").alias("started_at"),
            F.col("orderedAt").alias("ended_at"),
            F.lit(1).alias("cart_count"),
            cart_value().alias("faturamento"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.has_reached(batch_id):
            return
        time_bucket = F.window(
            "started_at", f"{self.gap // timedelta(microseconds=1)} microseconds"
        )
        new_intervals_df = self._combine(batch_df, time_bucket)
        intervals_df = new_intervals_df.unionByName(
            self._reachable(batch_df), allowMissingColumns=True
        )
        with ScratchSpace(self.spark) as scratch:
            affected_df, stats = scratch.measure(
                self._in_changed_sessions(intervals_df), days=F.collect_set(PARTITION)
            )
            superseded_df = affected_df.filter(F.col(PARTITION).isNotNull())
            existing_df = self.sessions.read(stats.days)
            unchanged_df = existing_df.join(
                superseded_df, ["cliente_id", "started_at"], "left_anti"
            )
            merged_df = self._combine(affected_df, "session_no")
            self.sessions.commit(
                merged_df, replace=stats.days, kept=unchanged_df, progress=batch_id
            )
        self.sessions.merge_appends()

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _reachable(self, orders_df: DataFrame) -> DataFrame:
        """Read these customers' stored sessions that may end late enough to merge with new orders."""
        min_date_expr = (F.min("started_at") - self.gap).cast("date").cast("string")
        min_date = orders_df.agg(min_date_expr).first()[0]
        partitions = self.sessions.snapshot().partitions
        candidate_dates = [date for date in partitions if min_date and date >= min_date]
        customers_df = orders_df.select("cliente_id").distinct()
        return self.sessions.read_located(candidate_dates).join(
            customers_df, "cliente_id", "left_semi"
        )

    def _in_changed_sessions(self, intervals_df: DataFrame) -> DataFrame:
        """Assign each interval a ``session_no`` and keep sessions that contain a new interval."""
        customer_window = Window.partitionBy("cliente_id").orderBy(
            "started_at", "ended_at"
        )
        prev_max_end = F.max("ended_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("cliente_id", "session_no")
        return (
            intervals_df.withColumn(
                "after_pause", F.col("started_at") > prev_max_end + self.gap
            )
            .withColumn("session_no", F.count_if("after_pause").over(customer_window))
            .withColumn(
                "changed", F.some(F.col(PARTITION).isNull()).over(session_window)
            )
            .filter("changed")
        )

    def _combine(self, intervals_df: DataFrame, group_key: ColumnOrName) -> DataFrame:
        merged_df = intervals_df.groupBy("cliente_id", group_key).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("cart_count").alias("cart_count"),
            total_money("faturamento").alias("faturamento"),
        )
        return merged_df.select(*self.SESSION.names)
