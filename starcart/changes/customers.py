"""Customer change processing: address history, late-arriving customers and revenue by state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.functions.money import total_money
from starcart.model.dimensions import build_customer_dimension
from starcart.model.events import deduplicate_events, is_placed_order
from starcart.model.sales import cart_value
from starcart.model.staging import flatten_customers, line_count
from starcart.operators.joins import lookup_join
from starcart.operators.merge import ChangeLog, read_rows_for_batch
from starcart.operators.ordered import (
    join_as_of,
    previous_value,
    running_sum,
    with_running_aggregates_per_key,
)
from starcart.operators.top import latest_per_key
from starcart.quality.rules import missing_keys, find_orphan_sales
from starcart.schemas import BOOLEAN, DIM_CUSTOMER, INT, LONG, STRING, TIMESTAMP, record
from starcart.sources.scratch import ScratchSpace
from starcart.sources.versioned import VersionedTable, hash_buckets, id_ranges

_VERSION_COLUMNS = ["changedAt", "update_id"]
_ADDRESS_SCHEMA = record(cidade=STRING, estado=STRING, pais=STRING)
_ADDRESS_RECORD_SCHEMA = record(
    record(cliente_id=LONG), _ADDRESS_SCHEMA, valid_from=TIMESTAMP, update_id=LONG
)
_VERSIONED_ADDRESS_SCHEMA = record(
    _ADDRESS_RECORD_SCHEMA, version_no=INT, valid_to=TIMESTAMP
)
_STORED_ADDRESS_SCHEMA = record(_VERSIONED_ADDRESS_SCHEMA, revision=LONG)
_STORED_CUSTOMER_SCHEMA = record(
    record(cliente_id=LONG, resolved=BOOLEAN, pedidos=LONG), DIM_CUSTOMER
)


class AddressHistory:
    """SCD Type 2 history of customer addresses, stored in ``folder``.

    Records that repeat the previous address are also stored, with a null version number: a late
    update may sort just before one and turn it into an address change. Each batch appends a new
    revision of only the records that it inserts, renumbers or closes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partition = id_ranges("cliente_id", bits=22)
        self.table = VersionedTable(
            spark, f"{folder}/address_history", _STORED_ADDRESS_SCHEMA, partition
        )
        self.log = ChangeLog(self.table, ["cliente_id", "valid_from"], ["revision"])

    def initialize(self, customers: DataFrame) -> None:
        """Write each customer's initial address as version 1, unless already initialized."""
        null_columns = dict.fromkeys(
            ("valid_from", "update_id", "valid_to", "revision"), F.lit(None)
        )
        self.table.initialize(
            customers.withColumns({**null_columns, "version_no": F.lit(1)})
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge updates by event time. Batches may be replayed or arrive out of order."""
        flattened = flatten_customers(updates).withColumnRenamed(
            "changedAt", "valid_from"
        )
        records = flattened.select(*_ADDRESS_RECORD_SCHEMA.names)
        revision = self.table.snapshot().version
        with ScratchSpace(self.table.spark) as scratch:
            incoming, stored = read_rows_for_batch(
                self.table, records, "cliente_id", scratch
            )
            existing = scratch.materialize(
                self.log.latest(stored).select(*_VERSIONED_ADDRESS_SCHEMA.names)
            )
            rebuilt = _assign_address_versions(
                existing.select(*incoming.columns).unionByName(incoming), scratch
            )
            changed = rebuilt.select(*existing.columns).subtract(existing)
            self.log.append(changed.withColumn("revision", F.lit(revision)))

    def versions(self) -> DataFrame:
        """Return one row per customer and version; ``valid_to`` is exclusive, null if current."""
        versioned_records = self.log.latest().filter(F.col("version_no").isNotNull())
        is_current = F.col("valid_to").isNull().alias("is_current")
        return versioned_records.select(
            "cliente_id",
            "version_no",
            *_ADDRESS_SCHEMA.names,
            "valid_from",
            "valid_to",
            is_current,
        )


def _assign_address_versions(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Number each address change and set its ``valid_to`` to the next version's ``valid_from``."""
    address = F.struct(*_ADDRESS_SCHEMA.names)
    order_columns = ["valid_from"]
    deduplicated = latest_per_key(records, ["cliente_id", "valid_from"], ["update_id"])
    with_previous = with_running_aggregates_per_key(
        deduplicated,
        "cliente_id",
        order_columns,
        scratch,
        before=previous_value(address),
    )
    address_changed = ~address.eqNullSafe(F.col("before"))
    with_change_count = with_running_aggregates_per_key(
        with_previous,
        "cliente_id",
        order_columns,
        scratch,
        moves=running_sum(address_changed.cast("int")),
    )
    versioned = with_change_count.withColumn(
        "version_no", F.when(address_changed, F.col("moves"))
    )
    end_times = versioned.filter(F.col("version_no") > 1).select(
        "cliente_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return lookup_join(versioned, end_times, ["cliente_id", "version_no"], "left")


class CustomerStore:
    """The customer dimension stored in ``folder``, with late-arriving members inferred from sales."""

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 8) -> None:
        partition = hash_buckets("cliente_id", num_buckets)
        self.table = VersionedTable(
            spark, f"{folder}/dim_clientes", _STORED_CUSTOMER_SCHEMA, partition
        )

    def initialize(self, customers: DataFrame) -> None:
        """Write the initial dimension unless the table is already initialized."""
        null_repair_columns = dict.fromkeys(("resolved", "pedidos"), F.lit(None))
        self.table.initialize(customers.withColumns(null_repair_columns))

    def repair(self, sales: DataFrame, updates: DataFrame) -> None:
        """Insert missing customers referenced by sales, then verify referential integrity.

        Each row is populated from the customer's latest update, or is a placeholder if none exists.
        """
        missing_customers = (
            find_orphan_sales(sales, self.dimension(), "cliente_id")
            .groupBy(F.col("cliente_id").alias("id"))
            .agg(F.count_distinct("pedido_id").alias("pedidos"))
        )
        late_customers = missing_customers.join(
            latest_per_key(updates, ["id"], _VERSION_COLUMNS), "id", "left"
        )
        flagged = late_customers.withColumn("resolved", F.col("update_id").isNotNull())
        self.table.commit(
            build_customer_dimension(flagged, keep=["resolved", "pedidos"])
        )
        if orphan_count := missing_keys(sales, self.dimension(), "cliente_id").count():
            raise RuntimeError(
                f"{orphan_count} customer id(s) are still unknown after the repair"
            )

    def dimension(self) -> DataFrame:
        """Return the current customer dimension."""
        return self.table.read().select(*DIM_CUSTOMER.names)

    def repaired(self) -> DataFrame:
        """Return the inserted rows with their order count and whether an update ``resolved`` them."""
        return self.table.read().filter(F.col("resolved").isNotNull())


def compute_revenue_by_state_at_order_time(
    events: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate new orders and revenue by the customer's state at order time and current state."""
    state = F.struct("pais", "estado").alias("state")
    state_updates = flatten_customers(updates).select(
        "cliente_id", *_VERSION_COLUMNS, state
    )
    state_history = state_updates.unionByName(
        customers.select("cliente_id", state), allowMissingColumns=True
    )
    current_states = latest_per_key(
        state_history, ["cliente_id"], _VERSION_COLUMNS
    ).select("cliente_id", F.col("state").alias("state_now"))
    order_events = events.filter(is_placed_order() & (line_count() > 0)).select(
        "event_id",
        F.col("userId").alias("cliente_id"),
        "orderedAt",
        cart_value().alias("valor_liquido"),
    )
    orders = deduplicate_events(order_events)
    orders_with_state = join_as_of(
        orders, state_history, "cliente_id", "orderedAt", *_VERSION_COLUMNS
    )
    unpivoted = lookup_join(
        orders_with_state, current_states, "cliente_id", "left"
    ).select(
        "valor_liquido",
        F.posexplode(F.array("state", "state_now")).alias("view", "place"),
    )

    def build_aggregates(view_index: int, suffix: str) -> list[Column]:
        matches_view = F.col("view") == view_index
        return [
            F.count_if(matches_view).alias(f"orders_{suffix}"),
            total_money(F.when(matches_view, F.col("valor_liquido"))).alias(
                f"revenue_{suffix}"
            ),
        ]

    return unpivoted.groupBy("place.pais", "place.estado").agg(
        *build_aggregates(0, "then"), *build_aggregates(1, "now")
    )
