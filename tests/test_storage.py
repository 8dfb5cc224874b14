"""Tests for scratch storage and versioned tables with atomic commits."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcart.operators.merge import ChangeLog, read_rows_for_batch
from starcart.sources.folders import Location
from starcart.sources.scratch import ScratchSpace, materialize, get_run_folder
from starcart.sources.versioned import APPENDS_PER_MERGE, VersionedTable, id_ranges
from tests.support import Stopped, make_df, sorted_rows, stop

TABLE_SCHEMA = "id long, month string"


@pytest.fixture
def table(spark, tmp_path):
    initial_df = make_df(
        spark, TABLE_SCHEMA, [(1, "2025-01"), (2, "2025-02"), (3, None)]
    )
    versioned_table = VersionedTable(
        spark, f"{tmp_path}/a table", initial_df.schema, F.col("month")
    )
    versioned_table.commit(initial_df)
    return versioned_table


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "another-job").mkdir()
    with get_run_folder(spark) as run_dir:
        assert Path(run_dir.path).parent == checkpoint_dir
        run_scoped_df = materialize(spark.range(3), "numbers")
        with ScratchSpace(spark) as scratch:
            _, metrics = scratch.measure(spark.range(5), highest=F.max("id"))
            assert metrics.highest == 4 and any(Path(scratch.path).iterdir())
        assert not Path(scratch.path).exists() and run_scoped_df.count() == 3
    assert not Path(run_dir.path).exists() and (checkpoint_dir / "another-job").exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_run_folder(mock_spark)


def test_commit_changes_only_affected_partitions_with_snapshot_isolation(spark, table):
    before = table.read()
    table.commit(
        make_df(spark, TABLE_SCHEMA, [(4, "2025-03"), (5, None)]), replace=["2025-02"]
    )
    assert sorted_rows(table.read(), "id") == [(1,), (3,), (4,), (5,)]
    assert sorted_rows(before, "id") == [(1,), (2,), (3,)]
    assert table.changed_since(1) == ["2025-02", "2025-03", "none"]
    assert [Path(path).name for path in table.superseded_paths()] == ["part=2025-02"]


def test_compaction_preserves_rows_and_progress(spark, table):
    table.commit(make_df(spark, TABLE_SCHEMA, [(4, "2025-01")]), progress=7)
    before = sorted_rows(table.read())
    table.compact()
    assert sorted_rows(table.read()) == before and table.has_reached(7)
    assert len(table.read(["2025-01"]).inputFiles()) == 1


def test_small_appends_keep_write_amplification_and_directory_count_bounded(
    spark, tmp_path
):
    def count_written_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    initial_df = spark.range(5_000).withColumn("version", F.lit(0))
    table = VersionedTable(
        spark, str(tmp_path), initial_df.schema, id_ranges("id", bits=22)
    )
    table.initialize(initial_df)
    change_log = ChangeLog(table, ["id"], ["version"])
    row_counts = [count_written_rows()]
    dir_counts = []
    for version in range(1, 31):
        change_log.append(
            make_df(
                spark, "id long, version int", [(0, version), (100 * version, version)]
            )
        )
        row_counts.append(count_written_rows())
        dir_counts.append(sum(map(len, table.snapshot().partitions.values())))

    assert (
        set(np.diff(row_counts)) == {2, 2 + APPENDS_PER_MERGE + 1}
        and max(dir_counts) <= 10
    )
    expected = [(0, 30), *((100 * version, version) for version in range(1, 31))]
    assert sorted_rows(change_log.latest().filter("version > 0")) == expected
    change_log.compact()
    assert table.read().count() == 5_000


def test_read_rows_for_batch_prunes_id_range_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), spark.range(1).schema, id_ranges("id", bits=4)
    )
    table.commit(spark.range(160))
    with ScratchSpace(spark) as scratch:
        _, existing_df = read_rows_for_batch(
            table, make_df(spark, "id long", [(1,), (159,)]), "id", scratch
        )
        assert sorted_rows(existing_df) == [(1,), (159,)]
        assert sum("part=" in path for path in existing_df.inputFiles()) == 2


def test_failed_commit_preserves_previous_version(spark, table, monkeypatch):
    monkeypatch.setattr(Location, "create_json", stop)
    with pytest.raises(Stopped):
        table.commit(
            make_df(spark, TABLE_SCHEMA, [(4, "2025-01")]),
            replace=["2025-01"],
            progress=7,
        )
    assert sorted_rows(table.read(), "id") == [(1,), (2,), (3,)]
    assert not table.has_reached(7)


def test_second_writer_cannot_overwrite_manifest(spark, tmp_path):
    manifest = Location(spark, f"{tmp_path}/1.json")
    manifest.create_json({"writer": "first"})
    with pytest.raises(FileExistsError):
        manifest.create_json({"writer": "second"})
    assert manifest.read_json() == {"writer": "first"}
