"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, protects against executor loss and gives the optimizer
accurate size statistics.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from starcart.session import is_local
from starcart.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4()


def get_run_folder(spark: SparkSession) -> TemporaryFolder:
    """This run's own folder under ``spark.checkpoint.dir``, which holds all its scratch tables.

    Results may read those tables lazily, so wrap a whole job in ``with run_folder(spark):`` to free
    them at its end. Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TemporaryFolder(spark, checkpoint_dir, _RUN_ID)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared scratch space."""
    return f"{get_run_folder(spark).path}/{label}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting ``path``, and read the table back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back to avoid recomputation."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


class ScratchSpace(TemporaryFolder):
    """Temporary storage for one batch or iterative job, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_run_folder(spark).path, uuid.uuid4())

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` and read them back using this scratch space's session."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def measure(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, Row]:
        """Run :meth:`materialize` and compute small named aggregates in the same pass."""
        observation = Observation()
        metric_columns = (
            aggregate.alias(name) for name, aggregate in aggregates.items()
        )
        materialized_df = self.materialize(rows.observe(observation, *metric_columns))
        return materialized_df, Row(**observation.get)
