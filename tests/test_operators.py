"""Test generic operators against native Spark and brute-force references on data with a hot key."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starcart.operators import ordered
from starcart.operators.joins import flag_matched_keys, lookup_join
from starcart.operators.quantiles import compute_exact_percentiles, with_quantile_scores
from starcart.operators.series import fill_gaps
from starcart.operators.spread import spread
from tests.support import assert_same_rows, make_df, rows, settings, sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def random_records(seed, count):
    choice = random.Random(seed).choice
    keys = [None, 1, 1, 1, 1, 1, 2, 3]
    values = [None, None, -4, 0, 7, 7, 7, 30]
    return [
        (row_id, choice(keys), choice([None, *range(4)]), choice(values))
        for row_id in range(count)
    ]


RECORDS = random_records(seed=3, count=400)


@pytest.fixture
def records(spark):
    return make_df(spark, "id long, key long, step long, value long", RECORDS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["long", "string", "double"])
def test_lookup_join_matches_native_join(spark, records, kind, how):
    lookup_rows = [
        (None, 0, "null"),
        (1, 0, "one"),
        (1, 0, "again"),
        (2, None, "two"),
        (9, 1, "unused"),
    ]
    left = records.withColumn("key", F.col("key").cast(kind))
    right = make_df(spark, "key long, step long, name string", lookup_rows)
    right = right.withColumn("key", F.col("key").cast(kind))
    joined = lookup_join(left, right, ["key", "step"], how)
    assert_same_rows(
        rows(joined), rows(left.join(right, ["key", "step"], how), *joined.columns)
    )


def test_flag_matched_keys_does_not_duplicate_rows(spark, records):
    known_keys = make_df(spark, "key long", [(1,), (1,), (None,)])
    flagged = sorted_rows(
        flag_matched_keys(records, known_keys, "key", "known"), "id", "known"
    )
    assert flagged == [(row_id, key == 1) for row_id, key, _, _ in RECORDS]


def running_columns():
    return {
        "total": ordered.running_sum("value"),
        "in_step": ordered.running_sum("value", restart_on=["step"]),
        "latest": ordered.latest_value("value"),
        "previous": ordered.previous_value("value"),
    }


def reference_window_columns(partition_keys):
    def running_window(*extra_keys, end=0):
        window = Window.partitionBy(*partition_keys, *extra_keys).orderBy("step", "id")
        return window.rowsBetween(Window.unboundedPreceding, end)

    total = F.sum(F.coalesce("value", F.lit(0)))
    last = F.last("value", ignorenulls=True)
    sums = [total.over(running_window()), total.over(running_window("step"))]
    return [*sums, last.over(running_window()), last.over(running_window(end=-1))]


@pytest.mark.parametrize(("by", "slices"), [(["key"], 1), (["key"], 37), ([], 8)])
def test_running_aggregates_match_native_window(spark, records, by, slices):
    with settings(spark, {"spark.sql.shuffle.partitions": slices}):
        result = ordered.with_running_aggregates(
            records, by, ["step", "id"], **running_columns()
        )
    assert_same_rows(rows(result), rows(records, "*", *reference_window_columns(by)))


@pytest.mark.parametrize("hot_key", [0, None])
def test_per_key_running_aggregates_match_native_window_on_skewed_keys(
    records, hot_key
):
    skewed_key = F.when(F.col("key") == 1, hot_key).otherwise(
        F.nullif(F.col("id") % 40, F.lit(7))
    )
    skewed = records.withColumn("key", skewed_key)
    result = ordered.with_running_aggregates_per_key(
        skewed, "key", ["step", "id"], **running_columns()
    )
    assert_same_rows(
        rows(result), rows(skewed, "*", *reference_window_columns(["key"]))
    )


def test_rank_handles_ties_across_partitions(records):
    ranked = ordered.rank_descending(records, ["key"], "value", "id", "rank")
    native_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    assert_same_rows(rows(ranked), rows(records, "*", native_rank))


def test_as_of_join_returns_effective_version(spark, records):
    versions = random_records(seed=4, count=30)
    events = records.filter(F.col("step").isNotNull()).select("id", "key", "step")

    def find_effective_version(key, step):
        candidates = [
            (-1 if valid_from is None else valid_from, version_id, value)
            for version_id, version_key, valid_from, value in versions
            if key is not None
            and version_key == key
            and (valid_from is None or valid_from <= step)
        ]
        return max(candidates, default=(None, None, None))[1:]

    versions_df = make_df(
        spark, "number long, key long, since long, value long", versions
    )
    joined = ordered.join_as_of(events, versions_df, "key", "step", "since", "number")
    assert_same_rows(
        rows(joined),
        [(*event, *find_effective_version(*event[1:])) for event in rows(events)],
    )


def test_exact_percentiles_match_numpy(records):
    quantiles = {"lowest": 0.0, "p17": 0.17, "median": 0.5, "p83": 0.83, "highest": 1.0}
    values_by_key = defaultdict(list)
    for row_id, key, _, value in RECORDS:
        if value is not None:
            values_by_key[key].append(value * (row_id % 11))
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in values_by_key.items()
    ]
    metric = F.col("value") * (F.col("id") % 11)
    assert_same_rows(
        rows(compute_exact_percentiles(records, ["key"], metric, quantiles)), expected
    )


def test_tied_values_get_same_quantile_score(records):
    values = [value for *_, value in RECORDS if value is not None]
    expected = {
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    }
    scored = with_quantile_scores(records, {"score": F.col("value")}, levels=5)
    assert set(rows(scored, "value", "score")) == expected | {(None, None)}


def test_fill_gaps_adds_missing_periods_for_each_group(spark):
    sparse = [
        ("a", date(2025, 2, 1), 5),
        (None, date(2024, 12, 1), 1),
        (None, date(2025, 3, 1), 2),
    ]
    series = make_df(spark, "name string, month date, count long", sparse)
    filled = sorted_rows(fill_gaps(series, "month", "month", by=["name"]))
    assert [count for *_, count in filled] == [1, 0, 0, 2, 0, 0, 5, 0]


def test_spread_repartitions_only_small_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )
    large_df = spark.range(100, numPartitions=2 * parallelism)
    assert spread(large_df, bulky_rows=True) is large_df
