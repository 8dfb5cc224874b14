"""Attach order dates to carts: recorded dates, or synthetic ones if the source has none."""

import calendar
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName
from starcart.functions.dates import date_literal
from starcart.functions.numbers import deterministic_uniform
from starcart.operators.joins import padded_left_lookup_join


@dataclass(frozen=True)
class RecordedDates:
    """Order dates from a ``table`` of ``pedido_id`` and ``data_pedido``."""

    table: DataFrame

    def attach(self, carts: DataFrame) -> DataFrame:
        """Add ``data_pedido`` to raw carts, null where none is recorded.

        The join runs before carts are exploded, so it shuffles one row per cart, not per line.
        """
        dates = self.table.select(F.col("pedido_id").alias("id"), "data_pedido")
        return padded_left_lookup_join(carts, dates, "id")


@dataclass(frozen=True)
class Backfill:
    """Deterministic order dates in the ``months`` calendar months before ``end`` (exclusive).

    Order volume grows linearly over the window. The trend is synthetic: it exists so that
    time-series reports can run and does not reflect real business growth.
    """

    end: date = field(default_factory=date.today)
    months: int = 18
    seed: int = 42

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError("the history window must cover at least one month")

    @property
    def start(self) -> date:
        """The first day of the window, clamped to month end if the start month is too short."""
        year, month_index = divmod(
            self.end.year * 12 + self.end.month - 1 - self.months, 12
        )
        _, month_length = calendar.monthrange(year, month_index + 1)
        return date(year, month_index + 1, min(self.end.day, month_length))

    @property
    def days(self) -> int:
        """The number of days in the window."""
        return (self.end - self.start).days

    def date_of(self, order_id: ColumnOrName) -> Column:
        """Derive a date from the order id alone, so it is deterministic and needs no shuffle."""
        # The square root of a uniform draw has a density that rises linearly from zero.
        offset = F.floor(self.days * F.sqrt(deterministic_uniform(order_id, self.seed)))
        return F.date_add(date_literal(self.start), offset.cast("int"))

    def attach(self, carts: DataFrame) -> DataFrame:
        """Add a synthetic ``data_pedido`` to raw carts."""
        return carts.withColumn("data_pedido", self.date_of("id"))


OrderDates = RecordedDates | Backfill

# Default window for the built-in queries. The end date is fixed to keep results reproducible.
DEFAULT_BACKFILL = Backfill(end=date(2026, 6, 20))
