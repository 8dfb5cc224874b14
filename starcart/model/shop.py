"""Model views over a directory of raw tables, at the grains the analyses need."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.model.dating import Backfill, RecordedDates
from starcart.model.dimensions import build_customer_dimension, build_product_dimension
from starcart.model.sales import (
    compute_order_totals,
    build_priced_lines,
    build_sales_fact,
)
from starcart.model.star import CartStar, build_star
from starcart.operators.joins import with_skew_padding
from starcart.operators.spread import spread
from starcart.sources.raw import read_raw


@dataclass(frozen=True)
class Shop:
    """Views over the raw Parquet tables in ``folder``. The ``dated_`` views omit undated orders."""

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return read_raw(self.spark, self.folder, name)

    def products(self, *keep: str) -> DataFrame:
        """Return the product dimension, with the staging columns in ``keep`` appended."""
        return build_product_dimension(self.raw("raw_products"), keep)

    def customers(self, *keep: str) -> DataFrame:
        """Return the customer dimension, with the staging columns in ``keep`` appended."""
        return build_customer_dimension(self.raw("raw_users"), keep)

    def carts(self) -> DataFrame:
        """Return the raw carts, including duplicates."""
        return self.raw("raw_carts")

    def recorded_dates(self) -> RecordedDates:
        """Return the recorded order dates."""
        return RecordedDates(self.raw("order_dates"))

    def carts_with_dates(self, dates: RecordedDates | None = None) -> DataFrame:
        """Left join raw carts to ``data_pedido`` from ``dates`` (default: the shop's own dates)."""
        return (dates or self.recorded_dates()).attach(with_skew_padding(self.carts()))

    def dated_carts(self) -> DataFrame:
        """Return the raw carts that have a recorded ``data_pedido``."""
        return self.carts_with_dates().filter(F.col("data_pedido").isNotNull())

    def lines(self) -> DataFrame:
        """Return priced lines without the order date, avoiding the join to the recorded dates."""
        return build_priced_lines(self.carts())

    def dated_lines(self) -> DataFrame:
        """Return the priced lines that have a recorded order date."""
        return build_priced_lines(self.dated_carts())

    def orders(self) -> DataFrame:
        """Return one row per order with its customer and net value."""
        return compute_order_totals(self.lines())

    def dated_orders(self) -> DataFrame:
        """Return orders with their recorded date. The join reuses the aggregation's shuffle."""
        dates = self.raw("order_dates").filter(F.col("data_pedido").isNotNull())
        return self.orders().join(dates, "pedido_id")

    def lines_with_dates(self) -> DataFrame:
        """Return all priced lines with their recorded order date, or null if there is none."""
        return build_priced_lines(self.carts_with_dates())

    def fact(self) -> DataFrame:
        """Return the sales fact table with recorded dates, including undated lines."""
        return build_sales_fact(self.carts_with_dates())

    def star(self, backfill: Backfill | None = None) -> CartStar:
        """Build the star schema with recorded dates, or synthetic ones if ``backfill`` is given.

        Like the dimensions, recorded dates use a shuffle hash join to avoid sorting the carts.
        """
        if backfill:
            carts = backfill.attach(spread(self.carts()))
        else:
            dates = RecordedDates(self.recorded_dates().table.hint("shuffle_hash"))
            carts = self.carts_with_dates(dates)
        return build_star(self.raw("raw_products"), self.raw("raw_users"), carts)
