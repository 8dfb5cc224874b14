"""Tests for tokenization, incremental token counts and packing against the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcart.llm import queries, token_counts
from starcart.llm.packing import first_fit_decreasing, pack_documents
from starcart.llm.token_counts import EDITS_SCHEMA, CountTree, apply_edits, count_tokens
from starcart.llm.tokenizing import TextEncoder, tokenizer_path
from starcart.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, random_words, read_table_rows
from tests.support import final_plan, make_df, rows, sorted_rows

DOCS_SCHEMA = "doc_id long, text string"
FRAGMENTS = [*" \n\t\xa0\x1c'sa1.é中😀", "  ", "ll", " the", "<|endoftext|>", "<|end"]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(queries.BYTE_BPE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    with open(vocabulary, "rb") as file:
        return TextEncoder(file.read())


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(text=st.text() | tricky_texts | st.sampled_from(EDGE_CASE_TEXTS))
def test_full_and_segmented_encoding_match_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(text).tolist() == ids_of(text)
    assert [
        i for segment in encoder.segments(text, 1) for i in encoder.encode(segment)
    ] == ids_of(text)


@pytest.mark.parametrize("unit", ["a", " ", "\n", "=-"])
def test_encodes_long_runs_of_repeated_characters(encoder, ids_of, unit):
    text = f"x{unit * (1_100_000 // len(unit))}y"
    assert encoder.encode(text).tolist() == ids_of(text)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    text=tricky_texts,
    edits=st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 20), tricky_texts), max_size=6
    ),
)
def test_count_tree_matches_full_recount_after_each_edit(encoder, ids_of, text, edits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "_LEAF_CHARS", 3)
        tree = CountTree.of(encoder, text)
        for start, length, replacement in edits:
            edited, _ = tree.edit(encoder, text, start, length, replacement)
            text = text[:start] + replacement + text[start + length :]
            assert (edited, tree.chars[1], tree.tokens[1]) == (
                text,
                len(text),
                len(ids_of(text)),
            )


@pytest.mark.parametrize("name", [queries.BYTE_BPE, "word_bpe_49k.json"])
def test_materialized_count_trees_stay_correct_across_edit_batches(spark, name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    texts = [*EDGE_CASE_TEXTS, *[" ".join(random_words(500, seed=5))] * 2]
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate(texts))
    counts_df = count_tokens(docs_df.withColumn("n_tokens", F.lit("old")), path)
    for start, length, replacement in [
        (0, 0, ""),
        (3, 900, " new words"),
        (1, 0, "x y" * 400),
    ]:
        edits = F.array(F.struct(F.lit(start), F.lit(length), F.lit(replacement)))
        counts_df = materialize(apply_edits(counts_df, edits, path), "counts")
        texts = [text[:start] + replacement + text[start + length :] for text in texts]
        expected_counts = map(
            len, tokenizer.encode_batch(texts, add_special_tokens=False)
        )
        assert sorted_rows(counts_df, "doc_id", "text", "n_tokens") == [
            (doc_id, *pair) for doc_id, pair in enumerate(zip(texts, expected_counts))
        ]


def test_edit_reencodes_only_small_span_of_long_text(spark, vocabulary, ids_of):
    text = " ".join(random_words(200_000, seed=6))
    docs_df = make_df(
        spark, f"text string, edits {EDITS_SCHEMA}", [(text, [(700_000, 3, "it's")])]
    )
    edited_df = apply_edits(count_tokens(docs_df, vocabulary), "edits", vocabulary)
    [(n_tokens, reencoded_chars)] = rows(edited_df, "n_tokens", "reencoded_chars")
    assert (
        n_tokens == len(ids_of(f"{text[:700_000]}it's{text[700_003:]}"))
        and reencoded_chars < 600
    )


def test_apply_edits_handles_null_empty_and_out_of_range_inputs(spark, vocabulary):
    cases = [
        (None, None, None, 0),
        (None, [(5, 5, "hello")], "hello", 1),
        ("one two", [], "one two", 2),
        ("one two", [None, (None, 3, "x"), (3, None, None)], "one two", 2),
        ("one two", [(-2, 5, "the"), (99, -1, " cats")], "the two cats", 3),
        ("one two", [(0, 99, "")], "", 0),
    ]
    docs_df = make_df(
        spark, f"text string, edits {EDITS_SCHEMA}", [case[:2] for case in cases]
    )
    counts_df = count_tokens(docs_df, vocabulary)
    for df in (
        counts_df,
        counts_df.withColumn("tree_chars", F.lit(None).cast("array<int>")),
    ):
        edited_df = apply_edits(df, "edits", vocabulary)
        assert rows(edited_df, "text", "n_tokens") == [case[2:] for case in cases]
    assert apply_edits(counts_df.limit(0), "edits", vocabulary).collect() == []


def test_first_fit_decreasing_matches_linear_scan():
    rng = random.Random(7)
    for count in (0, 1, 2, 5, 64, 300):
        sizes, bins = [rng.randint(1, 20) for _ in range(count)], []
        for index in sorted(range(count), key=lambda i: -sizes[i]):
            candidate_bins = [
                b for b in bins if sum(sizes[i] for i in b) + sizes[index] <= 20
            ]
            if not candidate_bins:
                bins.append([])
            (candidate_bins or bins[-1:])[0].append(index)
        assert first_fit_decreasing(sizes, 20) == bins


def sequence_lengths(placements):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_each_token_exactly_once_for_edge_cases(
    spark, vocabulary, ids_of, like_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, None, "word " * 30_000]
    records = [*enumerate(texts), (None, "no id"), *[(77, "the same row")] * 60]
    docs_df = make_df(spark, DOCS_SCHEMA, records).withColumns(
        {"group": F.lit("x"), "length": F.lit("y")}
    )

    def pack(df):
        return pack_documents(df, vocabulary, capacity=16, group_documents=10)

    chunks = sorted_rows(pack(docs_df))
    expected = []
    for doc_id, text in records:
        ids = np.array([*ids_of(text), 0], "<u4")
        for start in range(0, len(ids), 16):
            chunk_tokens = ids[start : start + 16]
            expected.append(
                (doc_id, start, len(chunk_tokens), len(ids), chunk_tokens.tobytes())
            )
    assert sorted((chunk[:5] for chunk in chunks), key=repr) == sorted(
        expected, key=repr
    )
    assert max(sequence_lengths((*chunk[5:], chunk[2]) for chunk in chunks)) == 16
    assert sorted_rows(pack(docs_df.repartition(3))) == chunks
    assert pack(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("flooded_id", [7, None])
def test_hot_key_duplicates_are_spread_across_groups(spark, vocabulary, flooded_id):
    records = [
        *enumerate(random_words(2_000, seed=18)),
        *[(flooded_id, "the same row")] * 1_007,
    ]
    packed_df = pack_documents(
        make_df(spark, DOCS_SCHEMA, records), vocabulary, group_documents=100
    )

    chunks = rows(packed_df, "doc_id", F.shiftright("sequence_id", 32))

    doc_id_counts, group_sizes = map(Counter, zip(*chunks))
    assert doc_id_counts == Counter(doc_id for doc_id, _ in records)
    assert len(group_sizes) == 31 and max(group_sizes.values()) < 130


def test_packs_corpus_densely_with_one_shuffle(spark, small_shop, ids_of):
    ids = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_table_rows(small_shop, "documents")
    }
    packed_df = queries.packed_sequences(spark, small_shop)
    assert final_plan(packed_df).count("Exchange") == 1
    chunks = packed_df.collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        chunk_tokens = np.array(ids[doc_id][start : start + length], "<u4")
        assert (checksum, doc_tokens) == (zlib.crc32(chunk_tokens), len(ids[doc_id]))
    lengths = sequence_lengths((*chunk[5:], chunk[2]) for chunk in chunks)
    assert sum(lengths) == sum(map(len, ids.values())) and max(lengths) == 1_024
    assert np.mean(lengths) > 0.98 * 1_024
