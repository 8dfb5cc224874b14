"""Tests for near-duplicate detection, validated against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.llm import near_duplicates, queries
from starcart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starcart.llm.shingles import JaccardSimilarity, TensoredBanding, bitmap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    brute_force_components,
    random_words,
    shingle_set,
)
from tests.support import assert_same_rows, make_df, rows

DOCS_SCHEMA = "doc_id long, text string"


def make_near_duplicate(words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"new{seed}x{position}"
    return " ".join(edited_words)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingles_and_hash_counts_match_reference(size):
    for text in [*EDGE_CASE_TEXTS, "a b a b A B", "É é"]:
        assert JaccardSimilarity(size).shingles(text) == shingle_set(text, size)
        assert len(JaccardSimilarity(size).hashes(text)) == len(shingle_set(text, size))


def test_lsh_miss_rate_matches_theoretical_probability():
    banding = TensoredBanding(half_bands=4, rows=2)
    jaccard = JaccardSimilarity(words=1)
    misses = []
    for seed in range(1_500):
        words = [f"{seed}-{i}" for i in range(60)]
        left, right = (
            banding.halves(jaccard.hashes(" ".join(p)))
            for p in (words[:45], words[15:])
        )
        misses.append(len(set(left[left == right] % 2)) < 2)
    assert np.mean(misses) == pytest.approx(banding.miss_probability(0.5), abs=0.04)
    assert TensoredBanding().miss_probability(0.8) < 3e-5


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives():
    words = random_words(140, seed=11)
    jaccard = JaccardSimilarity(words=2)
    texts = [
        make_near_duplicate(words[: 110 + seed % 30], seed % 9, seed)
        for seed in range(120)
    ]
    texts.sort(key=lambda text: len(jaccard.hashes(text)))
    hashes = list(map(jaccard.hashes, texts))
    sets = list(map(jaccard.shingles, texts))
    prefiltered = jaccard.possible_partners(
        np.array(list(map(len, hashes))), list(map(bitmap, hashes))
    )
    candidate_pairs = {(a, b) for a, candidates in prefiltered for b in candidates}
    true_pairs = {
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if jaccard.holds(sets[a], sets[b])
    }
    assert (
        true_pairs
        and true_pairs <= candidate_pairs
        and len(candidate_pairs) < 1.5 * len(true_pairs)
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = random_words(400, seed=12)
    long_doc_words = random_words(60_000, seed=13)
    texts = [
        *(" ".join(words[:count]) for count in (14, 12)),
        *(" ".join(words[20 : 20 + count]) for count in (104, 83)),
        *(" ".join(words[start : start + 100]) for start in range(290, 140, -10)),
        " ".join(long_doc_words),
        make_near_duplicate(long_doc_words, 300, seed=1),
        " ".join(long_doc_words[:40_000]),
        *["Short  TEXT", "short\ttext\n", "ÉCOLE", "école", None, None, "", "", " "],
    ]
    ids = random.Random(14).sample(range(-(2**62), 2**62, 2**40), len(texts))
    components = brute_force_components(dict(zip(ids, texts)), 5)
    records = [*zip(ids, texts), (ids[0], texts[0]), (None, texts[0])]
    docs_df = make_df(spark, DOCS_SCHEMA, records).withColumns(
        {"kept": F.lit(0), "label": F.lit("x")}
    )

    actual = rows(find_near_duplicates(docs_df))

    assert (
        components[ids[0]] == components[ids[1]]
        and components[ids[2]] != components[ids[3]]
    )
    expected = [
        (i, len(shingle_set(text, 5)), components.get(i)) for i, text in records
    ]
    assert_same_rows(actual, [(*row, row[0] == row[2]) for row in expected])


@pytest.fixture
def largest_tiles(monkeypatch):
    """Spy on ``_by_tile`` and record the maximum row count per tile for each call."""
    max_sizes = []
    original_by_tile = near_duplicates._by_tile

    def by_tile_spy(members_df, *columns):
        max_sizes.append(
            members_df.groupBy("tile").count().agg(F.max("count")).first()[0]
        )
        return original_by_tile(members_df, *columns)

    monkeypatch.setattr(near_duplicates, "_by_tile", by_tile_spy)
    return max_sizes


def test_identical_rows_are_deduplicated_before_tiling(spark, largest_tiles):
    text = " ".join(random_words(100, seed=19))
    docs_df = make_df(spark, DOCS_SCHEMA, [(1, f"{text} end"), *[(2, text)] * 500])
    assert rows(find_near_duplicates(docs_df), "component_id") == [(1,)] * 501
    assert max(largest_tiles) == 2


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_buckets_are_split_without_losing_matches(
    spark, largest_tiles, monkeypatch
):
    words = random_words(100, seed=15)
    outliers = [make_near_duplicate(words, 12, seed) for seed in range(1_000, 1_025)]
    texts = [make_near_duplicate(words, seed % 5, seed) for seed in range(300)]
    texts += [*outliers, *(f"{text} and more" for text in outliers)]
    random.Random(16).shuffle(texts)
    monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_IDS", 10)
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate(texts))
    result_df = find_near_duplicates(
        docs_df, JaccardSimilarity(words=2), block_weight=7_000
    )

    expected = brute_force_components(dict(enumerate(texts)), 2)
    assert dict(rows(result_df, "doc_id", "component_id")) == expected
    assert len(set(expected.values())) == 26 and max(filter(None, largest_tiles)) < 80


def test_deduplication_keeps_longest_text_per_id_regardless_of_row_order(spark):
    text = " ".join(random_words(30, seed=17))
    expected = [
        (1, text, "a"),
        (3, "long text", "a"),
        (4, "tie", "b"),
        (5, "even", "b"),
    ]
    expected += [(None, text, "a")] * 2
    leading_dups = [(2, None, "a"), (3, "short", "b"), (4, "tie", "a")]
    trailing_dups = [(2, text, "a"), (3, None, "c"), (5, "even", "a"), (1, text, "a")]
    docs_df = make_df(
        spark, f"{DOCS_SCHEMA}, row string", [*leading_dups, *expected, *trailing_dups]
    )
    docs_df = docs_df.withColumns(
        {"kept": F.create_map(F.lit(1), F.lit(2)), "_route": F.lit(0)}
    )

    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(rows(deduped_df, "doc_id", "text", "row"), expected)


def test_components_match_reference_sql(spark, medium_shop):
    result_df = queries.near_duplicate_components(spark, medium_shop)
    assert_matches_sql(result_df, "near_duplicate_components", medium_shop)
