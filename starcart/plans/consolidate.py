"""Consolidate multiple shops into one star schema, with every row traceable to its shop.

Ids are unique only within a shop, so each dimension also has a surrogate key of the form
``<shop>:<id>``. Tables are partitioned by shop, and reloading a shop overwrites only its own
partitions.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.functions.money import total_money
from starcart.functions.numbers import total
from starcart.model.dating import DEFAULT_BACKFILL, Backfill
from starcart.model.dimensions import (
    build_calendar_dimension,
    build_customer_dimension,
    build_product_dimension,
)
from starcart.model.sales import build_sales_fact
from starcart.model.shop import Shop
from starcart.model.star import Star
from starcart.operators.joins import shuffle_hash_lookup_join
from starcart.operators.spread import KeyLoad
from starcart.plans.load import register_table
from starcart.schemas import DIM_CALENDAR, STAR_TABLES, STRING, record
from starcart.sources.csv_files import read_csv_table
from starcart.sources.download import parse_download
from starcart.sources.folders import Location
from starcart.sources.responses import read_responses
from starcart.sources.scratch import ScratchSpace, write_table

log = logging.getLogger(__name__)

# Prefix for the names of the consolidated tables in the catalog.
TABLE_PREFIX = "all_"

_DIMENSION_ID_COLUMNS = {"dim_produtos": "produto_id", "dim_clientes": "cliente_id"}
_SURROGATE_KEY_COLUMNS = {"produto_id": "produto_key", "cliente_id": "cliente_key"}
_FACT_TABLE = "fato_vendas"


class CombinedStar:
    """A multi-shop star schema stored in ``folder``, with audit records in ``folder/audit``.

    All fact rows are retained. Dimension rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the first occurrence.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def load_raw(self, shop: str, data_dir: str) -> None:
        """Load a shop from its raw tables, which have unique ids and recorded order dates."""
        star = Shop(self.spark, data_dir).star()
        for table_name in (*_DIMENSION_ID_COLUMNS, _FACT_TABLE):
            self._store(shop, table_name, getattr(star, table_name))

    def load_landed(
        self, shop: str, landing_dir: str, backfill: Backfill = DEFAULT_BACKFILL
    ) -> None:
        """Load a shop from landed responses, backfilling synthetic order dates."""
        with ScratchSpace(self.spark) as scratch:
            download = parse_download(read_responses(self.spark, landing_dir), scratch)
            if Location(self.spark, self._path(shop, _FACT_TABLE)).exists():
                download.require_collections()
            self._set_aside(shop, "missing_pages", download.missing_pages)

            def read_with_lineage(collection: str) -> DataFrame:
                origin = F.array("response_id", "record_no")
                return download.traced_records(collection).withColumn("origin", origin)

            products = build_product_dimension(
                read_with_lineage("products"), keep=["origin"]
            )
            customers = build_customer_dimension(
                read_with_lineage("users"), keep=["origin"]
            )
            self._store_first_of_each(shop, "dim_produtos", products)
            self._store_first_of_each(shop, "dim_clientes", customers)
            self._store(
                shop,
                _FACT_TABLE,
                build_sales_fact(backfill.attach(download.records("carts"))),
            )

    def load_archive(self, shop: str, csv_dir: str) -> None:
        """Load a shop from its star schema CSV files, without recomputing amounts or bands."""
        for table_name in (*_DIMENSION_ID_COLUMNS, _FACT_TABLE):
            scan = read_csv_table(
                self.spark, csv_dir, table_name, STAR_TABLES[table_name]
            )
            self._set_aside(shop, f"rejected_files_{table_name}", scan.rejected)
            if table_name in _DIMENSION_ID_COLUMNS:
                self._store_first_of_each(shop, table_name, scan.traced)
            else:
                self._store(shop, table_name, scan.rows)

    def publish(self) -> Star:
        """Register the consolidated tables, with one calendar dimension spanning all orders."""
        tables = {}
        for table_name in (*_DIMENSION_ID_COLUMNS, _FACT_TABLE):
            key_types = dict.fromkeys(_build_surrogate_keys("", table_name), STRING)
            schema = record(STAR_TABLES[table_name], **key_types, shop=STRING)
            tables[table_name] = register_table(
                self._place(table_name), TABLE_PREFIX + table_name, schema, "shop"
            )
        calendar_location = self._place("dim_calendario")
        write_table(
            build_calendar_dimension(tables[_FACT_TABLE]), calendar_location.path
        )
        calendar = register_table(
            calendar_location, f"{TABLE_PREFIX}dim_calendario", DIM_CALENDAR
        )
        return Star(**tables, dim_calendario=calendar)

    def _store(self, shop: str, table_name: str, df: DataFrame) -> None:
        write_table(
            df.withColumns(_build_surrogate_keys(shop, table_name)),
            self._path(shop, table_name),
        )

    def _store_first_of_each(self, shop: str, table_name: str, df: DataFrame) -> None:
        has_id = F.col(_DIMENSION_ID_COLUMNS[table_name]).isNotNull()
        first_record = F.min_by(
            F.struct(*STAR_TABLES[table_name].names), "origin"
        ).alias("first")
        dropped_count = (F.count("*") - F.max(has_id.cast("int"))).alias("left_out")
        with ScratchSpace(self.spark) as scratch:
            deduped = scratch.materialize(
                df.groupBy(_DIMENSION_ID_COLUMNS[table_name]).agg(
                    first_record, dropped_count
                )
            )
            self._store(shop, table_name, deduped.filter(has_id).select("first.*"))
            self._set_aside(
                shop,
                f"left_out_{table_name}",
                deduped.filter("left_out > 0").drop("first"),
            )

    def _set_aside(self, shop: str, audit_name: str, df: DataFrame) -> None:
        path = self._path(shop, f"audit/{audit_name}")
        if count := write_table(df, path).count():
            log.warning("%d finding(s) in %s", count, path)

    def _place(self, table_name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{table_name}")

    def _path(self, shop: str, table_name: str) -> str:
        if not re.fullmatch(r"\w+", shop, re.ASCII):
            raise ValueError(
                f"a shop's name may hold only letters, digits and _, not {shop!r}"
            )
        return f"{self.folder}/{table_name}/shop={shop}"


def sales_by_shop(star: Star) -> DataFrame:
    """Aggregate a published star's lines, orders and net revenue by shop, category and age band.

    Lines are partitioned by order before the distinct count, so the number of ids held per task
    stays bounded as the data grows. The partial counts cover disjoint orders and can be summed.
    """
    group_cols = ["shop", "categoria", "faixa_etaria"]

    def aggregate_sales(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*group_cols).agg(
            F.count("*").alias("line_count"),
            F.count_distinct("pedido_id").alias("pedidos"),
            total_money("valor_liquido").alias("faturamento"),
        )

    categories = star.dim_produtos.select("produto_key", "categoria")
    age_bands = star.dim_clientes.select("cliente_key", "faixa_etaria")
    with_age_band = shuffle_hash_lookup_join(
        star.fato_vendas, age_bands, "cliente_key", "left"
    )
    enriched = shuffle_hash_lookup_join(
        with_age_band, categories, "produto_key", "left"
    )
    partial_aggregates = KeyLoad.of(star.fato_vendas, "pedido_id").aggregate(
        enriched, aggregate_sales
    )
    return partial_aggregates.groupBy(*group_cols).agg(
        total("line_count").alias("line_count"),
        total("pedidos").alias("pedidos"),
        total_money("faturamento").alias("faturamento"),
    )


def _build_surrogate_keys(shop: str, table_name: str) -> dict[str, Column]:
    """Build a key that is unique across shops for each id column. Null ids yield null keys."""
    id_cols = (
        name for name in _SURROGATE_KEY_COLUMNS if name in STAR_TABLES[table_name].names
    )
    return {
        _SURROGATE_KEY_COLUMNS[name]: F.concat(
            F.lit(f"{shop}:"), F.col(name).cast("string")
        )
        for name in id_cols
    }
