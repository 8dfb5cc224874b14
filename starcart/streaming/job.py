"""Shared checkpointing, trigger and micro-batch handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcart.model.events import deduplicate_events
from starcart.operators.merge import append_batch, key_range
from starcart.schemas import LONG, TIMESTAMP, record
from starcart.sources.scratch import ScratchSpace
from starcart.sources.versioned import VersionedTable


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes all
    available data and stops. The last batch can be replayed with the same id after a restart,
    so ``process_batch`` must be idempotent.
    """
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``job_dir``.

    A new instance on the same directory resumes the job without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Run in the background at a trigger interval such as ``"1 minute"``, or until caught up."""
        transformed_df = self.transform(stream_df)
        checkpoint_path = f"{self.folder}/checkpoint"
        return start_stream(transformed_df, checkpoint_path, self._deliver, every)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch to compute it only once and bind it to the job's own SparkSession.
        with ScratchSpace(self.spark) as scratch:
            self.apply(scratch.materialize(batch_df), batch_id)


class DeduplicatedEventJob(StreamingJob):
    """Base class for jobs that process each cart event once, even if it is late or duplicated.

    ``transform`` must preserve ``event_id`` and ``receivedAt``. Spark's built-in streaming
    deduplication would shuffle all copies of an event to one task. This job deduplicates map-side
    first, then anti-joins against a table of seen ids. Duplicates carry the same first-arrival
    date as the original, so each batch only reads the partitions for the dates it contains.
    """

    SEEN = record(event_id=LONG, receivedAt=TIMESTAMP)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        received_date = F.col("receivedAt").cast("date")
        self.seen = VersionedTable(
            spark, f"{job_dir}/seen_events", self.SEEN, received_date
        )

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.has_reached(batch_id):
            return
        stat_exprs = {
            "days": F.collect_set(self.seen.partition),
            **key_range("event_id"),
        }
        with ScratchSpace(self.spark) as scratch:
            events_df, stats = scratch.measure(
                deduplicate_events(batch_df), **stat_exprs
            )
            in_id_range = F.col("event_id").between(stats.low, stats.high)
            seen_df = self.seen.read(stats.days).filter(in_id_range)
            new_events_df = scratch.materialize(
                events_df.join(seen_df, "event_id", "left_anti")
            )
            self.apply(new_events_df, batch_id)
            # Commit the seen ids last so that a retried batch finds the same new events.
            append_batch(self.seen, new_events_df, batch_id)
