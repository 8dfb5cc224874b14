"""Entry points that run each streaming job to completion on a replay of the stored feeds.

Each job stores its checkpoint and tables in ``output`` and resumes when rerun with the same path.
"""

from pyspark.sql import DataFrame, SparkSession

from starcart.model.shop import Shop
from starcart.sources.scratch import new_scratch_path
from starcart.streaming.deliveries import replay_as_stream
from starcart.streaming.job import StreamingJob
from starcart.streaming.orders import (
    FactIngest,
    QuickCancellationAlerts,
    RuleViolationMonitor,
)
from starcart.streaming.responses import ResponseIngest
from starcart.streaming.revenue import (
    CategoryShare,
    CorrectedRevenue,
    DailyTopProducts,
    HourlyRevenue,
)
from starcart.streaming.sessions import ShoppingSessions


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new orders exactly once as priced sales lines with category and age band."""
    shop = Shop(spark, data_dir)
    job = FactIngest(spark, _folder(spark, output), shop.products(), shop.customers())
    return _replay_carts(job, shop)


def stream_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count violations of the four business rules in the order feed per arrival date."""
    shop = Shop(spark, data_dir)
    job = RuleViolationMonitor(
        spark, _folder(spark, output), shop.products(), shop.customers()
    )
    return _replay_carts(job, shop)


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate orders, units and net revenue per hour."""
    return _replay_carts(
        HourlyRevenue(spark, _folder(spark, output)), Shop(spark, data_dir)
    )


def stream_category_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each category's revenue share over 24-hour windows that slide every six hours."""
    shop = Shop(spark, data_dir)
    return _replay_carts(
        CategoryShare(spark, _folder(spark, output), shop.products()), shop
    )


def stream_daily_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each day's top ten products by net revenue."""
    shop = Shop(spark, data_dir)
    return _replay_carts(
        DailyTopProducts(spark, _folder(spark, output), shop.products()), shop
    )


def stream_corrected_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily revenue, accounting for order corrections and cancellations."""
    return _replay_carts(
        CorrectedRevenue(spark, _folder(spark, output)), Shop(spark, data_dir)
    )


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each customer's orders by inactivity gap."""
    return _replay_carts(
        ShoppingSessions(spark, _folder(spark, output)), Shop(spark, data_dir)
    )


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each order that is cancelled within 24 hours of being received."""
    return _replay_carts(
        QuickCancellationAlerts(spark, _folder(spark, output)), Shop(spark, data_dir)
    )


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each API page exactly once, quarantine invalid responses, and count the outcomes."""
    job = ResponseIngest(spark, _folder(spark, output))
    return job.catch_up(
        replay_as_stream(spark, data_dir, "api_responses", f"{job.folder}/landing")
    )


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "stream")


def _replay_carts(job: StreamingJob, shop: Shop) -> DataFrame:
    return job.catch_up(
        replay_as_stream(shop.spark, shop.folder, "cart_feed", f"{job.folder}/landing")
    )
