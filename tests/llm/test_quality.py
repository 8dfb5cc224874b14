"""Tests for quality scoring: CRF inference against brute force, and held-out accuracy."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcart.llm import crf, quality, queries
from starcart.llm.line_features import FEATURES, LineFeatures
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, write_corpus
from tests.support import make_df, rows

# Synthetic spam text.
SPAM = "BUY!! NOW!! CHEAP!! " * 12
PROSE = (
    "Eand as nttionble. Eraning of a and thersh erorst esor inblend eson with iningly ha. The"
    " anhaat edonor than was rees, was onnd erth enestion orer ththst, ththtion haenon ther ontith."
)
OFFSETS = np.array([0, 3, 4, 9])


@pytest.fixture(scope="module")
def score(spark, medium_shop):
    model = queries.build_quality_model(spark, medium_shop)

    def score_texts(*texts):
        docs_df = make_df(spark, "text string", [(text,) for text in texts])
        scored_df = quality.score_quality(
            docs_df.withColumn("score", F.lit("old")), model
        )
        return rows(scored_df, "score", "line_scores")

    return score_texts


@pytest.fixture
def chains():
    rng = np.random.default_rng(4)
    levels = rng.integers(1, crf.LEVELS, size=(9, 2))
    return levels, rng.normal(size=4 + 6 * crf.LEVELS) * np.repeat(
        [1, 0.2], [4, 6 * crf.LEVELS]
    )


def make_chain_model(weights):
    return crf.ChainModel(
        weights[4:].reshape(-1, crf.LEVELS), weights[:4].reshape(2, 2)
    )


def test_marginals_and_likelihood_match_brute_force(chains):
    levels, weights = chains
    model = make_chain_model(weights)
    features = crf.add_neighbour_features(levels, OFFSETS)
    label_seqs = np.array(list(itertools.product([0, 1], repeat=9)))
    non_start_idx = np.setdiff1d(range(9), OFFSETS)
    transition_scores = model.transitions[
        label_seqs[:, non_start_idx - 1], label_seqs[:, non_start_idx]
    ].sum(axis=1)
    probs = np.exp(label_seqs @ model.evidence(features) + transition_scores)
    probs /= probs.sum()
    assert model.marginals(levels, OFFSETS) == pytest.approx(probs @ label_seqs)
    loss, _ = crf.negative_log_likelihood(model, features, label_seqs[77], OFFSETS)
    assert loss == pytest.approx(-np.log(probs[77]))


def test_gradient_matches_finite_differences(chains):
    levels, weights = chains
    features = crf.add_neighbour_features(levels, OFFSETS)
    labels = np.array([1, 1, 0, 1, 0, 0, 1, 1, 0])

    def loss_and_grad(params):
        return crf.negative_log_likelihood(
            make_chain_model(params), features, labels, OFFSETS
        )

    perturbations = 1e-6 * np.eye(len(weights))
    numerical_grad = [
        (loss_and_grad(weights + h)[0] - loss_and_grad(weights - h)[0]) / 2e-6
        for h in perturbations
    ]
    assert loss_and_grad(weights)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_line_features_are_independent_of_batching():
    batched = LineFeatures(pa.array(EDGE_CASE_TEXTS * 2))
    unbatched_levels = [
        LineFeatures(pa.array([text])).levels for text in EDGE_CASE_TEXTS * 2
    ]
    assert np.array_equal(batched.levels, np.vstack(unbatched_levels))
    assert np.diff(batched.offsets).tolist() == [
        t.count("\n") + 1 for t in EDGE_CASE_TEXTS * 2
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(score):
    lines = [PROSE, PROSE.swapcase().capitalize(), SPAM, SPAM * 3]
    [(doc_score, line_scores)] = score("\n".join(lines))
    assert [prob > 0.5 for prob in line_scores] == [True, True, False, False]
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert doc_score == pytest.approx(np.average(line_scores, weights=lengths))


def test_line_score_depends_on_adjacent_lines(score):
    prose_result, spam_result = score(
        f"{PROSE}\nThe end.\nAnd {PROSE}", f"{SPAM}\nThe end.\n{SPAM}"
    )
    assert prose_result[1][1] > 0.5 > spam_result[1][1]


def test_handles_edge_case_texts(score):
    long_text = f"{PROSE}\n" * 1_000 + f"{SPAM}\n" * 9_000
    *blank, long, first, duplicate = score(None, "", " \n\t", long_text, PROSE, PROSE)
    assert [doc_score for doc_score, _ in blank] == [0, 0, 0]
    assert long[0] < 0.3 and len(long[1]) == 10_001
    assert first == duplicate and first[0] > 0.5


def test_training_sample_respects_limits_without_splitting_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "fit_chain_model", lambda levels, *_: levels)
    doc_rows = [
        *enumerate(["a\nb\nc"] * 30),
        (1, "a\nb\nc"),
        (None, "a"),
        (40, None),
        (41, "\n" * 99),
    ]
    docs_df = make_df(spark, "doc_id long, text string", doc_rows).withColumn(
        "quality", F.lit("clash")
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(50)] + [
        (1, 0),
        (2, None),
        (None, 1),
    ]
    labels_df = make_df(spark, "doc_id long, quality int", label_rows)
    assert quality.train_quality_model(docs_df, labels_df, max_lines=20).shape == (
        18,
        len(FEATURES),
    )
    valid_df = docs_df.filter("doc_id < 40")
    assert len(quality.train_quality_model(valid_df, labels_df, max_documents=4)) == 12


def test_held_out_accuracy_meets_threshold(spark, medium_shop):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_shop, "labels")
    }
    predictions = rows(queries.document_quality(spark, medium_shop))
    assert len(predictions) == len(read_table_rows(medium_shop, "documents"))
    for doc_id, held_out, doc_score, predicted, _ in predictions:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= doc_score <= 1 and predicted == (doc_score >= 0.3)
    assert (
        np.mean(
            [
                labels[row[0]] == row[3]
                for row in predictions
                if row[1] and row[0] in labels
            ]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_id = next(
        doc_id for doc_id in range(50) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    )
    data_dir = write_corpus(
        tmp_path, documents=[(held_out_id, SPAM)], labels=[(held_out_id, 0)]
    )
    assert rows(queries.document_quality(spark, data_dir)) == [
        (held_out_id, True, 0.5, 1, [0.5])
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.document_quality(spark, write_corpus(tmp_path)).collect() == []
