"""Product change processing: dimension upserts, snapshot diffs, and price and stock history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.functions.numbers import finite, parse_number, total
from starcart.model.dimensions import build_product_dimension
from starcart.model.events import get_placed_orders
from starcart.model.staging import explode_cart_lines, flatten_products
from starcart.operators.merge import ChangeLog, read_rows_for_batch
from starcart.operators.ordered import (
    join_as_of,
    latest_value,
    running_sum,
    with_running_aggregates_per_key,
)
from starcart.operators.top import latest_per_key
from starcart.schemas import BOOLEAN, DIM_PRODUCT, LONG, TIMESTAMP, record
from starcart.sources.scratch import ScratchSpace
from starcart.sources.versioned import VersionedTable, id_ranges

# Maximum absolute difference at which two prices are considered equal.
PRICE_TOLERANCE = 0.005

_VERSION_COLUMNS = ["changedAt", "update_id"]
_STORED_PRODUCT_SCHEMA = record(
    DIM_PRODUCT, changedAt=TIMESTAMP, update_id=LONG, deleted=BOOLEAN
)


def get_latest_records(updates: DataFrame) -> DataFrame:
    """Return each product's latest update as a dimension row with version and ``deleted`` flag."""
    return build_product_dimension(
        latest_per_key(updates, ["id"], _VERSION_COLUMNS),
        keep=[*_VERSION_COLUMNS, "deleted"],
    )


class ProductStore:
    """The product dimension, stored in ``folder`` as a change log that each batch appends to.

    Deleted products are retained as tombstones and filtered out on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partition = id_ranges("produto_id", bits=22)
        self.table = VersionedTable(
            spark, f"{folder}/dim_produtos", _STORED_PRODUCT_SCHEMA, partition
        )
        self.log = ChangeLog(self.table, ["produto_id"], _VERSION_COLUMNS)

    def initialize(self, products: DataFrame) -> None:
        """Write the initial dimension unless the table is already initialized."""
        null_version_columns = dict.fromkeys(_VERSION_COLUMNS, F.lit(None))
        self.table.initialize(
            products.withColumns({**null_version_columns, "deleted": F.lit(False)})
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply inserts, updates and deletes. Batches may be replayed or arrive out of order."""
        version = F.struct(*_VERSION_COLUMNS)
        stored_version = F.col("held")
        with ScratchSpace(self.table.spark) as scratch:
            incoming, stored = read_rows_for_batch(
                self.table, get_latest_records(updates), "produto_id", scratch
            )
            latest_versions = stored.groupBy("produto_id").agg(
                F.max(version).alias("held")
            )
            joined = incoming.join(latest_versions, "produto_id", "left")
            self.log.append(
                joined.filter(stored_version.isNull() | (version > stored_version))
            )

    def dimension(self) -> DataFrame:
        """Return the current product dimension."""
        return self.log.latest().filter(~F.col("deleted")).select(*DIM_PRODUCT.names)


def apply_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the product dimension with the updates applied, without persisting it."""
    upserts = (
        get_latest_records(updates).filter(~F.col("deleted")).select(*DIM_PRODUCT.names)
    )
    changed_ids = updates.select(F.col("id").alias("produto_id")).distinct()
    return products.join(changed_ids, "produto_id", "left_anti").unionByName(upserts)


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products ``added``, ``removed`` or ``changed`` between two dimension snapshots."""
    attributes = DIM_PRODUCT.names[1:]
    before, after = F.col("before"), F.col("after")
    joined = old.select("produto_id", F.struct(*attributes).alias("before")).join(
        new.select("produto_id", F.struct(*attributes).alias("after")),
        "produto_id",
        "full",
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in attributes
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "produto_id",
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        before["preco"].alias("old_preco"),
        after["preco"].alias("new_preco"),
    )


def join_price_at_order_time(
    events: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each new order line to the catalog price as of the order time.

    ``update_id`` identifies the matched update, or is null for the initial catalog. The list price
    is null if that record is missing, deleted or unparseable, with no fallback to an older price.
    """
    output_columns = ["event_id", "line_no", "pedido_id", "produto_id", "preco_unit"]
    lines = explode_cart_lines(get_placed_orders(events)).select(
        *output_columns, "orderedAt"
    )
    list_price = F.when(~F.col("deleted"), parse_number("preco")).alias("list_price")
    price_updates = flatten_products(updates).select(
        "produto_id", *_VERSION_COLUMNS, list_price
    )
    initial_prices = products.select("produto_id", F.col("preco").alias("list_price"))
    price_history = price_updates.unionByName(initial_prices, allowMissingColumns=True)
    joined = join_as_of(
        lines, price_history, "produto_id", "orderedAt", *_VERSION_COLUMNS
    )
    price_differs = F.abs(finite("preco_unit") - F.col("list_price")) > PRICE_TOLERANCE
    return joined.select(
        *output_columns, "update_id", "list_price", price_differs.alias("differs")
    )


def find_stockout_periods(updates: DataFrame, events: DataFrame) -> DataFrame:
    """Return each product's contiguous out-of-stock periods and the units ordered during each.

    A restock or a delete ends a period; other updates with a null stock level are ignored.
    ``ended_at`` is exclusive, and null for an ongoing stockout.
    """
    stock_updates = (
        latest_per_key(updates, ["id", "changedAt"], ["update_id"])
        .filter(F.col("deleted") | F.col("stock").isNotNull())
        .select(
            F.col("id").alias("produto_id"),
            F.col("changedAt").alias("at"),
            (~F.col("deleted") & (F.col("stock") <= 0)).alias("is_out"),
        )
    )
    order_lines = (
        explode_cart_lines(get_placed_orders(events))
        .filter(F.col("quantidade") > 0)
        .select("produto_id", F.col("orderedAt").alias("at"), "event_id", "quantidade")
    )
    is_out_of_stock = F.col("is_out")
    is_available = F.coalesce(~F.col("is_out"), F.lit(False))
    # Stock updates have a null event ID, so they sort before orders with the same timestamp.
    timeline = with_running_aggregates_per_key(
        stock_updates.unionByName(order_lines, allowMissingColumns=True),
        "produto_id",
        ["at", "event_id"],
        in_spell=latest_value(is_out_of_stock),
        times_available=running_sum(is_available.cast("int")),
    )
    # Rows in a period share a running count. The closing update increments it, so subtract that.
    period_id = (F.col("times_available") - is_available.cast("int")).alias("spell")
    return (
        timeline.filter(F.col("in_spell") | is_available)
        .groupBy("produto_id", period_id)
        .agg(
            F.min(F.when(is_out_of_stock, F.col("at"))).alias("started_at"),
            F.min(F.when(is_available, F.col("at"))).alias("ended_at"),
            total("quantidade").alias("units_ordered"),
        )
        .filter(F.col("started_at").isNotNull())
        .drop("spell")
    )
