"""Tests for streaming failure recovery and stateful processing across micro-batches."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcart import schemas
from starcart.model.events import deduplicate_events
from starcart.registry import all_queries
from starcart.sources.raw import RAW_TABLES
from starcart.streaming import deliveries
from starcart.streaming.deliveries import read_parquet_stream, replay_as_stream
from starcart.streaming.job import start_stream
from starcart.streaming.orders import QuickCancellationAlerts
from starcart.streaming.responses import ResponseIngest
from starcart.streaming.revenue import CorrectedRevenue, HourlyRevenue
from starcart.streaming.sessions import ShoppingSessions
from tests.support import (
    NOON,
    make_arrow_table,
    assert_matches_sql,
    at,
    event,
    final_plan,
    line,
    response,
    rows,
    sorted_rows,
    stopping_at_commit,
)

# Number of tables each job commits to per micro-batch.
COMMITS_PER_BATCH = {
    "stream_category_share": 2,
    "stream_corrected_revenue": 2,
    "stream_daily_top_products": 3,
    "stream_fact_ingest": 2,
    "stream_hourly_revenue": 2,
    "stream_quick_cancellations": 3,
    "stream_response_ingest": 5,
    "stream_shopping_sessions": 2,
    "stream_validation": 3,
}


class LandingDirectory:
    """A streaming source directory that tests add Parquet files to, one at a time."""

    def __init__(self, spark, folder, name="cart_feed"):
        folder.mkdir()
        self.folder, self.name = folder, name
        self.stream = read_parquet_stream(spark, str(folder), RAW_TABLES[name])

    def land(self, *records):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.name, records), self.folder / f"{file_index}.parquet"
        )
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "cart_feed.parquet")


@pytest.mark.parametrize("name", COMMITS_PER_BATCH)
def test_recovers_from_partially_committed_batch_without_data_loss(
    spark, odd_shop, tmp_path, name
):
    job = all_queries()[name]
    with (
        stopping_at_commit(2 * COMMITS_PER_BATCH[name]),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        job(spark, odd_shop, str(tmp_path))
    # Fail after the batch is fully written but before Spark checkpoints it, forcing a replay.
    with (
        stopping_at_commit(1, after=True),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        job(spark, odd_shop, str(tmp_path))
    assert_matches_sql(job(spark, odd_shop, str(tmp_path)), name, odd_shop)


def test_late_order_merges_sessions_across_midnight(spark, feed, tmp_path):
    def make_order(order_id, minutes):
        return event(
            order_id, order_id, "create", line(1), ordered=at(hours=12, minutes=minutes)
        )

    job = ShoppingSessions(spark, f"{tmp_path}/job")
    assert (
        job.catch_up(
            feed.land(make_order(1, -25), make_order(2, 35), make_order(3, 66))
        ).count()
        == 3
    )
    assert sorted_rows(
        job.catch_up(feed.land(make_order(4, 5), make_order(1, -25)))
    ) == [
        (1, at(hours=12, minutes=-25), at(hours=12, minutes=35), 3, 30.0),
        (1, at(hours=12, minutes=66), at(hours=12, minutes=66), 1, 10.0),
    ]


def test_correction_retracts_previous_order_version(spark, feed, tmp_path):
    job = CorrectedRevenue(spark, f"{tmp_path}/job")
    after_create = job.catch_up(feed.land(event(1, 10, "create", line(1))))
    assert rows(after_create) == [(date(2026, 6, 20), 1, 0, 10.0)]
    job.catch_up(feed.land(event(3, 10, "update", line(1, 3), ordered=at(days=30))))
    after_late_cancel = job.catch_up(feed.land(event(2, 10, "cancel")))
    assert rows(after_late_cancel) == [(date(2026, 7, 20), 1, 0, 30.0)]


def test_cancellation_alerts_handle_cancel_arriving_before_create(
    spark, feed, tmp_path
):
    cancels = [event(3, 10, "cancel"), event(4, 11, "cancel")]
    create_at_cutoff = event(1, 10, "create", line(1), received=at(hours=24))
    create_after_cutoff = event(
        2, 11, "create", line(1), received=at(hours=24, microseconds=1)
    )
    job = QuickCancellationAlerts(spark, f"{tmp_path}/job")
    assert job.catch_up(feed.land(*cancels)).count() == 0
    alerts = job.catch_up(feed.land(create_at_cutoff, create_after_cutoff, *cancels))
    assert rows(alerts) == [(1, 3, 10, 1, -86_400.0, 10.0)]


def test_earlier_response_replaces_loaded_page(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path / "landing", "api_responses")
    job = ResponseIngest(spark, f"{tmp_path}/job")
    job.catch_up(
        landing_dir.land(
            response(5, "users", 1, '{"users": [{"id": 50}, {"id": 51}]}'),
            response(6, "users", 2, '{"users": [{"id": 60}]}'),
            response(7, "carts", 1, '{"carts": [{"id": 70}]}'),
        )
    )
    job.catch_up(
        landing_dir.land(
            response(3, "users", 2, None, status=503),
            response(4, "users", 1, '{"users": [{"id": 40}]}'),
            response(8, "carts", 1, '{"carts": [{"id": 80}]}'),
        )
    )
    loaded = {
        name: sorted_rows(job.tables[name].read(), "id") for name in schemas.COLLECTIONS
    }
    assert loaded == {"products": [], "users": [(40,), (60,)], "carts": [(70,)]}
    assert rows(job.tables["quarantine"].read(), "response_id", "problem") == [
        (3, "status 503")
    ]


def test_json_files_are_ingested_incrementally(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "users-9.json").touch()
    job = ResponseIngest(spark, f"{tmp_path}/job")
    for page in (1, 2):
        (tmp_path / "landing" / f"users-{page}.json").write_text(
            '{"users":\n[{"id": 1}]}'
        )
        outcomes = sorted_rows(job.catch_up_with_files(f"{tmp_path}/landing"))
        assert outcomes == [
            ("users", "loaded", page, page, page),
            ("users", "malformed", 1, 1, 0),
        ]
    assert rows(job.tables["quarantine"].read(), "page_id", "body") == [(9, "")]


def test_duplicate_events_are_aggregated_before_shuffle_and_counted_once(
    spark, feed, tmp_path
):
    job = HourlyRevenue(spark, f"{tmp_path}/job")
    duplicates = [event(1, 10, "create", line(1))] * 5_000
    job.catch_up(feed.land(*duplicates))
    late_event = event(2, 11, "create", line(1), received=at(days=900))
    assert rows(job.catch_up(feed.land(*duplicates, late_event))) == [
        (NOON, 2, 2, 20.0, 10.0)
    ]
    plan = final_plan(deduplicate_events(spark.read.parquet(str(feed.folder))))
    assert "Aggregate" in plan.partition("Exchange")[2]


def test_processing_time_trigger_publishes_results_while_running(spark, feed, tmp_path):
    job = HourlyRevenue(spark, f"{tmp_path}/job")
    query = job.start(
        feed.land(event(1, 10, "create", line(1, 2))), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and rows(job.result()) == [(NOON, 1, 2, 20.0, 20.0)]
    finally:
        query.stop()


@pytest.mark.parametrize("limit, expected", [(1_000, [2] * 3), (1, [1] * 6)])
def test_multi_file_source_is_replayed_in_place_in_bounded_batches(
    spark, feed, tmp_path, monkeypatch, limit, expected
):
    monkeypatch.setattr(deliveries, "MAX_FILES_PER_BATCH", limit)
    for event_id in range(6):
        feed.land(event(event_id, event_id, "create"))
    stream = replay_as_stream(spark, str(tmp_path), "cart_feed", f"{tmp_path}/landing")
    batch_sizes = []
    query = start_stream(
        stream, f"{tmp_path}/job", lambda batch, _: batch_sizes.append(batch.count())
    )
    query.awaitTermination()
    assert batch_sizes == expected and not (tmp_path / "landing").exists()
