"""Helpers for running Python in Spark tasks on batches of bounded size."""

import itertools
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcart.session import get_shuffle_partitions

# Number of text bytes or array elements processed per slice.
SLICE_SIZE = 1 << 20
_ROW_BATCH_SIZE = 512
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIP_LIBRARY_LOCK = Lock()


def sanitise_utf8(column: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema_ddl: str,
    func: Callable[..., Iterable],
) -> DataFrame:
    """Add the columns defined in ``schema_ddl``, replacing any with the same names.

    ``func`` receives one Arrow array per input and returns the values of each new column. It is
    called on slices in which the first input, a string or an array, totals about ``SLICE_SIZE``.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        outputs = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slices(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for a filter.
    results = F.arrow_udf(compute_batch, schema).asNondeterministic()(*inputs)
    temp_column = f"_{uuid.uuid4().hex}"
    output_columns = {name: F.col(temp_column)[name] for name in schema.names}
    return (
        df.withColumn(temp_column, results)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_sorted_groups(
    sorted_df: DataFrame,
    schema_ddl: str,
    func: Callable[[int, Iterator[tuple]], Iterable[tuple]],
) -> DataFrame:
    """Group by the first column and return the rows yielded by ``func(key, rows)`` for each group.

    ``sorted_df`` must be partitioned and sorted by that column, which is omitted from ``rows``.
    Input and output are streamed, so small groups have little overhead and large groups are never
    held in memory in full.
    """
    prepare_workers(sorted_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(_iter_rows(batches), itemgetter(0))
        results = itertools.chain.from_iterable(
            func(key, (row[1:] for row in group)) for key, group in groups
        )
        while batch_rows := list(itertools.islice(results, _ROW_BATCH_SIZE)):
            yield _to_record_batch(zip(*batch_rows), arrow_schema)

    return sorted_df.mapInArrow(compute_partition, schema_ddl)


def deal(df: DataFrame, group_column: str, num_groups: int) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin to avoid hash partitioning skew."""
    num_partitions = min(num_groups, get_shuffle_partitions(df.sparkSession))
    with_partition_id = df.withColumn(
        "task", (F.col(group_column) % num_partitions).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "task")


def compute_partition_count(total: int, partition_size: int) -> int:
    """Return ``total / partition_size`` rounded up, with a minimum of one partition."""
    return max(1, -(-total // partition_size))


def slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of strings or arrays, each up to ``SLICE_SIZE`` plus one value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_SIZE)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(values)])
    )


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers and limit the Arrow batch size.

    With Spark's default, one batch of texts and its copies can use hundreds of megabytes. A limit
    already set on the session is preserved.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_SIZE)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors, unless it was submitted as an archive."""
    package = Path(__file__).parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package.name}-sources.zip"
    )
    with _SHIP_LIBRARY_LOCK:
        if archive.exists() or not package.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source in package.rglob("*.py"):
                zip_file.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(str(archive))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            batch_slice = batch.slice(start, _ROW_BATCH_SIZE)
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
