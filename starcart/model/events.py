"""The cart change feed: one event each time an order is created, updated or cancelled.

``event_id`` orders the changes to a cart. Events may arrive late or be delivered more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.operators.top import latest_per_key

CREATE = "create"
CANCEL = "cancel"


def is_action(action: str) -> Column:
    """Return whether an event's action exactly matches ``action``."""
    return F.col("action") == action


def is_placed_order() -> Column:
    """Return whether an event is a create event with a non-null ``orderedAt``."""
    return is_action(CREATE) & F.col("orderedAt").isNotNull()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``. This shuffles, so drop unneeded data first.

    Each task deduplicates locally before the shuffle, so heavily duplicated events cause no skew.
    """
    return events.dropDuplicates(["event_id"])


def get_placed_orders(events: DataFrame) -> DataFrame:
    """Return deduplicated create events with a non-null ``orderedAt``."""
    return deduplicate_events(events.filter(is_placed_order()))


def get_latest_cart_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each cart."""
    return latest_per_key(events, ["id"], ["event_id"])


def with_order_date(events: DataFrame) -> DataFrame:
    """Add ``data_pedido``, the date on which the order was placed."""
    return events.withColumn("data_pedido", F.col("orderedAt").cast("date"))
