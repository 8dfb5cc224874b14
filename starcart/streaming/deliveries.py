"""Streaming sources for Parquet landing directories and replays of stored feeds."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcart.sources.folders import Location
from starcart.sources.raw import RAW_TABLES, raw_path, read_raw

MAX_FILES_PER_BATCH = 1_000
_MAX_ROWS_PER_FILE = 100_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder``, reading at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession, data_dir: str, feed: str, landing: str, batches: int = 3
) -> DataFrame:
    """Replay the raw table ``feed`` as a stream to backfill a job's tables.

    Produces roughly ``batches`` micro-batches, or more if needed to cap the batch size.
    A table with enough files is streamed in place. Otherwise its rows are first copied unchanged
    into smaller files under ``landing``, and a restarted job reuses those files.
    """
    source = Location(spark, raw_path(data_dir, feed)).require(f"the table {feed}")
    if source.count_names() < batches:
        source = Location(spark, landing)
        _split_feed_if_needed(read_raw(spark, data_dir, feed), source, batches)
    files_per_batch = min(
        math.ceil(source.count_names() / batches), MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(spark, source.path, RAW_TABLES[feed], files_per_batch)


def _split_feed_if_needed(df: DataFrame, target: Location, num_files: int) -> None:
    success_marker = target / "_delivered.json"
    if not success_marker.exists():
        row_count = df.count()
        rows_per_file = min(math.ceil(row_count / num_files), _MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            target.path, mode="overwrite"
        )
        success_marker.create_json({"rows": row_count})
