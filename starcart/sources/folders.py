"""File system utilities for the cluster's configured storage."""

import json
import uuid
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder accessed through the same Hadoop file system that Spark uses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self.spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, independent of the working directory."""
        return self._system.makeQualified(self._handle).toString()

    @property
    def modified(self) -> datetime:
        """The file's last modification time, in UTC."""
        millis = self._system.getFileStatus(self._handle).getModificationTime()
        return datetime.fromtimestamp(millis / 1_000, timezone.utc)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def require(self, description: str) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` with ``description`` if missing."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.path}")
        return self

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def count_names(self) -> int:
        """Count the entries in :meth:`names` without fetching each one. Return 0 for a file."""
        return len(self._system.globStatus((self / "[^._]*")._handle) or ())

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file without overwriting an existing one."""
        temp_file = (
            Location(self.spark, self._handle.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"another run has already written {self.path}")


class TemporaryFolder(Location):
    """A uniquely named folder under ``parent`` that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str, folder_id: uuid.UUID) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/starcart-{folder_id.hex}")

    def __enter__(self) -> "TemporaryFolder":
        self._system.mkdirs(self._handle)
        return self

    def __exit__(self, *error: object) -> None:
        self._system.delete(self._handle, True)


def list_empty_files(
    spark: SparkSession, paths: list[str], pattern: str = "*"
) -> DataFrame:
    """Return ``file_path, file_name, file_modification_time`` for each zero-byte file.

    Spark lists these files but produces no rows for them, so counts would otherwise miss them.
    """

    def strip_scheme(uri: str) -> str:
        return uri.partition(":")[2].lstrip("/")

    # Only paths are collected, and Spark already holds this listing on the driver for any scan.
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths)
    )
    non_empty_files = (
        files_df.filter("length > 0").select("_metadata.file_path").toArrow()
    )
    non_empty_paths = set(map(strip_scheme, non_empty_files["file_path"].to_pylist()))
    empty_uris = [
        uri for uri in files_df.inputFiles() if strip_scheme(uri) not in non_empty_paths
    ]
    modification_times = [Location(spark, unquote(uri)).modified for uri in empty_uris]
    columns = {
        "file_path": pa.array(empty_uris, pa.string()),
        "file_name": pa.array(
            [uri.rpartition("/")[2] for uri in empty_uris], pa.string()
        ),
        "file_modification_time": pa.array(
            modification_times, pa.timestamp("us", "UTC")
        ),
    }
    return spark.createDataFrame(pa.table(columns))
