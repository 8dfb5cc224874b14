"""Load the four star schema tables from CSV files and register them in the catalog."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcart.concurrency import run_for_each
from starcart.functions.numbers import total
from starcart.model.star import Star
from starcart.schemas import STAR_TABLES
from starcart.sources.csv_files import CsvScan, read_csv_table
from starcart.sources.folders import Location


@dataclass(frozen=True)
class LoadedStar:
    """The published tables and their source CSV scans."""

    star: Star
    scans: dict[str, CsvScan]

    def report(self) -> DataFrame:
        """Count loaded files, rejected files, rows and null values for each published table."""
        return reduce(DataFrame.unionByName, map(self._table_report, self.scans))

    def _table_report(self, name: str) -> DataFrame:
        df = getattr(self.star, name)
        is_accepted = F.col("accepted")
        file_counts = F.struct(
            F.count_if(is_accepted).alias("files_loaded"),
            F.count_if(~is_accepted).alias("files_rejected"),
        )
        nulls_per_row = sum(F.col(column).isNull().cast("int") for column in df.columns)
        return (
            df.agg(
                F.count("*").alias("rows_loaded"),
                total(nulls_per_row).alias("null_fields"),
            )
            .withColumn("files", self.scans[name].files.agg(file_counts).scalar())
            .select(
                F.lit(name).alias("table_name"), "files.*", "rows_loaded", "null_fields"
            )
        )


def scan_star(spark: SparkSession, csv_dir: str) -> dict[str, CsvScan]:
    """Scan the CSV files of the four star tables, raising an error if ``csv_dir`` is missing."""

    def scan_table(name: str) -> CsvScan:
        return read_csv_table(spark, csv_dir, name, STAR_TABLES[name])

    return run_for_each(spark, STAR_TABLES, scan_table)


def publish_star(star: Star, warehouse_dir: str) -> Star:
    """Write the four tables as Parquet and register them, replacing any existing tables."""
    spark = star.fato_vendas.sparkSession

    def write_parquet(name: str) -> None:
        getattr(star, name).write.mode("overwrite").parquet(f"{warehouse_dir}/{name}")

    run_for_each(spark, STAR_TABLES, write_parquet)
    return register_star(spark, warehouse_dir)


def register_star(spark: SparkSession, warehouse_dir: str) -> Star:
    """Register the four stored tables in the current database, replacing any existing tables."""
    locations = _get_table_locations(spark, warehouse_dir)
    return Star(
        **{
            name: register_table(locations[name], name, STAR_TABLES[name])
            for name in locations
        }
    )


def register_table(
    location: Location, name: str, schema: StructType, partition_col: str | None = None
) -> DataFrame:
    """Register an external Parquet table, replacing any table or temp view with the same name."""
    spark = location.spark
    partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {{path}}"
    spark.sql(ddl, path=location.qualified)
    if partition_col:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def open_star(spark: SparkSession, warehouse_dir: str) -> Star:
    """Expose a stored star schema as temp views, leaving catalog tables unchanged."""
    tables = {}
    for name, location in _get_table_locations(spark, warehouse_dir).items():
        tables[name] = spark.read.schema(STAR_TABLES[name]).parquet(location.qualified)
        tables[name].createOrReplaceTempView(name)
    return Star(**tables)


def _get_table_locations(
    spark: SparkSession, warehouse_dir: str
) -> dict[str, Location]:
    warehouse = Location(spark, warehouse_dir)
    return {
        name: (warehouse / name).require(f"the table {name}") for name in STAR_TABLES
    }


def load_star(spark: SparkSession, csv_dir: str, warehouse_dir: str) -> LoadedStar:
    """Load and publish the star schema from CSV, rejecting any file with an invalid header.

    Tables are overwritten, so rerunning an interrupted load does not duplicate rows.
    """
    scans = scan_star(spark, csv_dir)
    star = Star(**{name: scan.rows for name, scan in scans.items()})
    return LoadedStar(publish_star(star, warehouse_dir), scans)
