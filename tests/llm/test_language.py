"""Tests for language identification: Viterbi decoding, mixed-language text, held-out accuracy."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.llm import queries, viterbi
from starcart.llm.language import identify_languages, train_language_model
from tests.llm.support import read_table_rows, write_corpus
from tests.support import make_df, rows

ENGLISH = "the weather was fine and they walked through the town with their friends that night "
GERMAN = (
    "das Wetter war schön und sie gingen mit ihren Freunden durch die Stadt zurück "
)
RUSSIAN = "погода была хорошая и они гуляли по городу со своими друзьями "
JAPANESE = "天気が良かったので友達と町を歩きました。"


@pytest.fixture(scope="module")
def identify(spark):
    examples = [("en", ENGLISH * 2), ("de", GERMAN), ("ru", RUSSIAN), ("ja", JAPANESE)]
    examples += [(None, "ignored"), ("xx", None), ("xx", "123")]
    model = train_language_model(
        make_df(spark, "lang string, text string", examples), bucket_bits=14
    )

    def predict_languages(*texts):
        docs_df = make_df(
            spark, "text string, score string", [(text, "old") for text in texts]
        )
        result_df = identify_languages(docs_df.withColumn("a.b", F.lit(1)), model)
        assert result_df.columns == ["text", "score", "a.b", "lang_pred", "spans"]
        return [
            (lang, score, [tuple(span.values()) for span in spans])
            for lang, score, spans in rows(result_df, "lang_pred", "score", "spans")
        ]

    return predict_languages


@pytest.mark.parametrize("window", [3, 1_024])
def test_viterbi_matches_brute_force_optimum(monkeypatch, window):
    monkeypatch.setattr(viterbi, "_WINDOW", window)
    rng = np.random.default_rng(3)
    for steps in [1, 2, 4, 7] * 15:
        scores, penalty = rng.integers(-4, 1, size=(3, steps)), rng.integers(1, 4)

        def score_path(labels):
            return scores[labels, range(steps)].sum() - penalty * np.count_nonzero(
                np.diff(labels)
            )

        spans = viterbi.decode_spans(scores, penalty)
        labels = [label for start, end, label in spans for _ in range(start, end)]
        assert score_path(labels) == max(
            map(score_path, itertools.product(range(3), repeat=steps))
        )
        assert all(prev[2] != curr[2] for prev, curr in itertools.pairwise(spans))


def test_splits_mixed_language_text_into_spans(identify):
    segments = {"en": ENGLISH, "de": GERMAN * 3, "ru": RUSSIAN, "ja": JAPANESE}
    offsets = list(itertools.accumulate(map(len, segments.values()), initial=0))
    [(lang, score, spans)] = identify("".join(segments.values()))
    assert spans == list(zip(offsets, offsets[1:], segments))
    assert lang == "de" and 0.5 < score < 0.7


def test_single_word_switches_language_only_if_script_differs(identify):
    same_script, mixed_script = identify(
        f"{ENGLISH}schön {ENGLISH}", f"{ENGLISH}мир {ENGLISH}"
    )
    assert [span[2] for span in same_script[2]] == ["en"]
    assert [span[2] for span in mixed_script[2]] == ["en", "ru", "en"]


def test_handles_edge_case_texts(identify):
    non_alpha_texts = [None, "", " \n", "123 ?! 😀", "\N{COMBINING ACUTE ACCENT}"]
    long_text = ENGLISH * 15_000 + GERMAN * 20_000
    *undetermined, greek, long, first, duplicate = identify(
        *non_alpha_texts, "καλημέρα", long_text, GERMAN, GERMAN
    )
    assert undetermined == [("und", 0.0, [])] * len(non_alpha_texts)
    assert greek == ("en", 0.0, [(0, 8, "en")])
    assert long[0] == "de" and long[2][1] == (
        len(ENGLISH) * 15_000,
        len(long_text),
        "de",
    )
    assert first == duplicate and first[:2] == ("de", pytest.approx(1))
    assert identify(None, "") == undetermined[:2]


def test_held_out_accuracy_meets_threshold(spark, medium_shop):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_shop, "documents")
    }
    predictions = rows(queries.document_languages(spark, medium_shop))
    assert sorted(row[0] for row in predictions) == sorted(true_langs)
    for doc_id, held_out, _, score, _ in predictions:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1) and 0 <= score <= 1
    assert (
        np.mean([true_langs[row[0]] == row[2] for row in predictions if row[1]]) >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_id = next(
        doc_id for doc_id in range(20) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    )
    data_dir = write_corpus(tmp_path, documents=[(held_out_id, ENGLISH, "en")])
    assert rows(queries.document_languages(spark, data_dir)) == [
        (held_out_id, True, "und", 0.0, [])
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.document_languages(spark, write_corpus(tmp_path)).collect() == []
