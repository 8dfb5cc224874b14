"""Streaming ingestion of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.concurrency import run_for_each
from starcart.functions.numbers import total
from starcart.operators.joins import lookup_join
from starcart.operators.merge import append_batch, read_rows_for_batch
from starcart.schemas import COLLECTIONS, INT, LONG, RESPONSE, STRING, record
from starcart.sources import responses
from starcart.sources.responses import HTTP_OK, PAGE_KEY_COLUMNS
from starcart.sources.scratch import ScratchSpace
from starcart.sources.versioned import VersionedTable, id_ranges
from starcart.streaming.job import StreamingJob

_LINEAGE_SCHEMA = record(batch_id=LONG, response_id=LONG, page_id=LONG)
_TABLE_SCHEMAS = {
    **{
        name: record(schema, _LINEAGE_SCHEMA, record_no=INT)
        for name, schema in COLLECTIONS.items()
    },
    "quarantine": record(RESPONSE, _LINEAGE_SCHEMA, problem=STRING),
    "ledger": record(
        _LINEAGE_SCHEMA, endpoint=STRING, status=INT, problem=STRING, record_count=LONG
    ),
}


class ResponseIngest(StreamingJob):
    """Maintains typed ``products``, ``users`` and ``carts`` tables, deduplicated by page.

    For each page, the valid response with the lowest id is loaded, replacing any previously loaded
    response. Invalid responses go to ``quarantine`` with the failure reason, and ``ledger`` logs
    every response without its body. Tables are partitioned by page id range. Each batch reads only
    the affected partitions and is append-only unless it replaces a page.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.tables = {
            name: VersionedTable(
                spark, f"{job_dir}/{name}", schema, id_ranges("page_id", bits=12)
            )
            for name, schema in _TABLE_SCHEMAS.items()
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Repartition since a batch may be one file. Shuffling a body is far cheaper than parsing it.
        return responses.parse_responses(
            stream_df.repartition("response_id", *PAGE_KEY_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lineage_cols = {"batch_id": F.lit(batch_id)}
        with ScratchSpace(self.spark) as scratch:
            ledger = self.tables["ledger"]
            valid_df = responses.get_first_usable_response_ids(batch_df)
            stale_partition_expr = F.when(F.col("held").isNotNull(), ledger.partition)
            accepted_df, stale_partitions = scratch.measure(
                self._new_winners(
                    *read_rows_for_batch(ledger, valid_df, "page_id", scratch)
                ),
                **{
                    name: F.collect_set(
                        F.when(F.col("endpoint") == name, stale_partition_expr)
                    )
                    for name in COLLECTIONS
                },
            )

            def write_table(name: str) -> None:
                if name in COLLECTIONS:
                    self._load(
                        name, batch_df, batch_id, accepted_df, stale_partitions[name]
                    )
                else:
                    invalid_df = responses.unusable_responses(batch_df)
                    append_batch(
                        self.tables[name],
                        invalid_df.withColumns(lineage_cols),
                        batch_id,
                    )

            run_for_each(self.spark, [*COLLECTIONS, "quarantine"], write_table)
        # Commit the ledger last so that a retried batch accepts the same responses.
        append_batch(
            self.tables["ledger"], batch_df.withColumns(lineage_cols), batch_id
        )

    def result(self) -> DataFrame:
        """Return response, page and record counts per endpoint and outcome."""
        ledger_df = self.tables["ledger"].read()
        accepted_df = responses.get_first_usable_response_ids(
            ledger_df
        ).withColumnRenamed("response_id", "chosen_id")
        outcome = (
            F.when(F.col("response_id") == F.col("chosen_id"), "loaded")
            .when(F.col("problem").isNull(), "superseded")
            .when(F.col("status") == HTTP_OK, "malformed")
            .otherwise("failed")
        )
        return (
            lookup_join(ledger_df, accepted_df, PAGE_KEY_COLUMNS, "left")
            .groupBy("endpoint", outcome.alias("outcome"))
            .agg(
                F.count("*").alias("responses"),
                F.count_distinct("page_id").alias("page_count"),
                total("record_count").alias("record_count"),
            )
        )

    def catch_up_with_files(self, landing_dir: str) -> DataFrame:
        """Run ``catch_up`` on a directory of JSON files, and also quarantine any empty files."""
        self.catch_up(responses.stream_response_files(self.spark, landing_dir))
        empty_responses_df = responses.check_responses(
            responses.read_empty_responses(self.spark, landing_dir)
        )
        for table in (self.tables["quarantine"], self.tables["ledger"]):
            with ScratchSpace(self.spark) as scratch:
                incoming_df, existing_df = read_rows_for_batch(
                    table, empty_responses_df, "page_id", scratch
                )
                new_df = incoming_df.join(
                    existing_df, ["response_id", *PAGE_KEY_COLUMNS], "left_anti"
                )
                table.commit(new_df.withColumn("batch_id", F.lit(None)))
        return self.result()

    @staticmethod
    def _new_winners(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        """Return responses that add or replace a page, with any prior response id in ``held``."""
        current_df = responses.get_first_usable_response_ids(
            ledger_df
        ).withColumnRenamed("response_id", "held")
        should_load = F.col("held").isNull() | (F.col("response_id") < F.col("held"))
        return incoming_df.join(current_df, PAGE_KEY_COLUMNS, "left").filter(
            should_load
        )

    def _load(
        self,
        name: str,
        batch_df: DataFrame,
        batch_id: int,
        accepted_df: DataFrame,
        stale_partitions: list[str],
    ) -> None:
        """Upsert the accepted pages, removing their previous records from ``stale_partitions``."""
        table = self.tables[name]
        if table.has_reached(batch_id):
            return
        pages_df = accepted_df.filter(F.col("endpoint") == name).select(
            *PAGE_KEY_COLUMNS, "response_id"
        )
        unchanged_df = lookup_join(
            table.read(stale_partitions), pages_df, "page_id", "left_anti"
        )
        responses_df = batch_df.join(pages_df, pages_df.columns, "left_semi")
        new_df = responses.traced_records(responses_df, name).withColumn(
            "batch_id", F.lit(batch_id)
        )
        table.commit(
            new_df, replace=stale_partitions, kept=unchanged_df, progress=batch_id
        )
        table.merge_appends()
