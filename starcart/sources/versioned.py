"""A partitioned Parquet table with atomic commits for merges and streaming writes.

Spark's overwrite mode is not atomic and cannot overwrite its own input. Each commit therefore
writes to a new directory, then publishes a small manifest listing every partition's directories.
A job that fails mid-write leaves the previous version intact. Concurrent writers are not supported.
"""

import itertools
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcart import schemas
from starcart.sources.folders import Location

PARTITION = "part"
NULL_PARTITION = "none"

# Number of same-tier commits in a partition that triggers compaction into the next tier.
APPENDS_PER_MERGE = 8

_COMMIT = "commit"

Reduction = Callable[[DataFrame], DataFrame]


def hash_buckets(key: str, num_buckets: int) -> Column:
    """Return a partition expression that hashes keys evenly into ``num_buckets`` partitions."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def id_ranges(key: str, bits: int, num_partitions: int = 1_024) -> Column:
    """Return a partition expression that co-locates ranges of ``2 ** bits`` consecutive ids.

    A batch of recent ids then touches few partitions. Ranges are assigned round-robin to
    ``num_partitions`` partitions, which bounds the partition count even for sparse ids.
    """
    return F.pmod(F.shiftright(key, bits), F.lit(num_partitions))


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. Version 0 is the table before its first commit.

    ``progress`` is the writer's offset in its input, such as a streaming batch id.
    ``partitions`` maps each partition to the commits that contain its rows.
    """

    version: int = 0
    progress: int | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored at ``path`` and partitioned by ``partition_expr``.

    Partition values should be simple and low-cardinality, such as dates, months or bucket numbers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition = F.coalesce(
            partition_expr.cast("string"), F.lit(NULL_PARTITION)
        )
        self._data = Location(spark, f"{path}/data")
        self._manifests = Location(spark, f"{path}/versions")
        versions = (int(name.removesuffix(".json")) for name in self._manifests.names())
        self._last_seen = max(versions, default=0)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, defaulting to the latest."""
        if version is None:
            version = self._latest_version()
        return (
            Snapshot(**self._manifest(version).read_json()) if version else Snapshot()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.snapshot().version > 0

    def has_reached(self, progress: int) -> bool:
        """Return whether the committed progress is at or beyond ``progress``."""
        committed = self.snapshot().progress
        return committed is not None and committed >= progress

    def read(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions. Later commits do not affect the result."""
        return self.read_located(partitions, version).drop(PARTITION)

    def read_located(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include each row's partition value in the ``PARTITION`` column."""
        commits_by_partition = self.snapshot(version).partitions
        selected = commits_by_partition if partitions is None else partitions
        return self._scan(
            {name: commits_by_partition.get(name, []) for name in selected}
        )

    def initialize(self, df: DataFrame) -> None:
        """Write the initial rows without a shuffle, unless the table already exists."""
        if not self.exists():
            self._publish(self._as_stored(df), {}, tier=None)

    def commit(
        self,
        new_df: DataFrame,
        replace: Iterable[str] = (),
        kept: DataFrame | None = None,
        progress: int | None = None,
    ) -> None:
        """Atomically overwrite the ``replace`` partitions with ``kept`` and append ``new_df``.

        Only ``new_df`` is shuffled. It is rebalanced so that small partitions produce few files
        and large partitions are written by many tasks.
        """
        df = self._balanced(new_df)
        existing = self.snapshot().partitions
        if kept is not None:
            df = df.unionByName(self._as_stored(kept))
        self._publish(df, {name: existing.get(name, []) for name in replace}, progress)

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions that were written or emptied after ``version``."""
        old = self.snapshot(version).partitions
        new = self.snapshot().partitions
        return sorted(name for name in {*old, *new} if old.get(name) != new.get(name))

    def compact(self, reduce_fn: Reduction = lambda df: df) -> None:
        """Rewrite each partition that spans multiple commits, applying ``reduce_fn`` to its rows."""
        existing = self.snapshot().partitions
        self._merge(
            {name: existing[name] for name in existing if existing[name][1:]},
            reduce_fn,
            tier=None,
        )

    def merge_appends(self, reduce_fn: Reduction = lambda df: df) -> None:
        """Run tiered compaction: like :meth:`compact`, but cheap enough to follow every append.

        Commits are merged only with others in the same tier, once enough have accumulated. Both
        the directory count per partition and write amplification grow only logarithmically.
        """
        for tier in itertools.count():
            tier_commits = {
                name: [commit for commit in commits if commit.startswith(f"{tier}-")]
                for name, commits in self.snapshot().partitions.items()
            }
            to_merge = {
                name: ids
                for name, ids in tier_commits.items()
                if len(ids) >= APPENDS_PER_MERGE
            }
            if not to_merge:
                return
            self._merge(to_merge, reduce_fn, tier + 1)

    def superseded_paths(self) -> list[str]:
        """Return directories unreferenced by the latest version, for a retention job to expire."""
        active_commits = self.snapshot().partitions
        return [
            self._path(commit, name)
            for commit in _list_partition_values(self._data)
            for name in _list_partition_values(self._folder(commit))
            if commit not in active_commits.get(name, ())
        ]

    def _scan(self, partitions: dict[str, list[str]]) -> DataFrame:
        paths = [
            self._path(commit, name)
            for name, commits in partitions.items()
            for commit in commits
        ]
        scan_schema = schemas.record(self.schema, **{PARTITION: schemas.STRING})
        if not paths:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in scan_schema
            )
            return self.spark.range(0).select(*null_cols).filter(F.lit(False))
        reader = self.spark.read.schema(
            schemas.record(scan_schema, **{_COMMIT: schemas.STRING})
        )
        return reader.option("basePath", self._data.path).parquet(*paths).drop(_COMMIT)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        return typed_df.withColumn(PARTITION, self.partition)

    def _balanced(self, df: DataFrame) -> DataFrame:
        return self._as_stored(df).hint("rebalance", PARTITION)

    def _merge(
        self, partitions: dict[str, list[str]], reduce_fn: Reduction, tier: int | None
    ) -> None:
        self._publish(
            self._balanced(reduce_fn(self._scan(partitions).drop(PARTITION))),
            partitions,
            tier=tier,
        )

    def _publish(
        self,
        df: DataFrame,
        replaced_commits: dict[str, list[str]],
        progress: int | None = None,
        tier: int | None = 0,
    ) -> None:
        """Write the data files, then the manifest. Skip the new version if nothing has changed.

        ``tier`` is the number of times appended rows have been compacted, or None for a bulk write.
        """
        current = self.snapshot()
        commit = f"{'bulk' if tier is None else tier}-{uuid.uuid4().hex}"
        df.write.partitionBy(PARTITION).parquet(self._folder(commit).path)
        partitions = {
            name: retained
            for name, commits in current.partitions.items()
            if (
                retained := [
                    c for c in commits if c not in replaced_commits.get(name, ())
                ]
            )
        }
        for name in _list_partition_values(self._folder(commit)):
            partitions[name] = [*partitions.get(name, ()), commit]
        if current.version and progress is None and partitions == current.partitions:
            return
        next_progress = current.progress if progress is None else progress
        next_snapshot = Snapshot(current.version + 1, next_progress, partitions)
        self._manifest(next_snapshot.version).create_json(asdict(next_snapshot))

    def _latest_version(self) -> int:
        """Probe for newer versions sequentially, so long-running streams avoid relisting them all."""
        version = self._last_seen
        while self._manifest(version + 1).exists():
            version += 1
        self._last_seen = version
        return version

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:012d}.json"

    def _folder(self, commit: str) -> Location:
        return self._data / f"{_COMMIT}={commit}"

    def _path(self, commit: str, partition: str) -> str:
        return f"{self._data.path}/{_COMMIT}={commit}/{PARTITION}={partition}"


def _list_partition_values(directory: Location) -> list[str]:
    """Return the partition values from the ``column=value`` subdirectories of ``directory``."""
    return [name.partition("=")[2] for name in directory.names()]
