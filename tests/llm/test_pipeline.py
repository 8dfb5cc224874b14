"""End-to-end tests from raw documents to packed sequences, using synthetic and edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starcart.llm.tables import DOCUMENT_COLUMNS
from starcart.sources.scratch import materialize
from tests.llm.support import CORPUS_SCHEMAS, read_table_rows, write_corpus
from tests.support import make_df, rows

FOOTER = "All of the rights are reserved by the owner of this page."


@pytest.fixture(scope="module")
def clean_texts(medium_shop):
    """Return long lines of English prose, each from a different high-quality document."""
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(medium_shop, "labels")
        if row["quality"]
    }
    docs = (
        row
        for row in read_table_rows(medium_shop, "documents")
        if row["doc_id"] in high_quality_ids
    )
    longest_lines = (
        max(row["text"].split("\n"), key=len) for row in docs if row["lang"] == "en"
    )
    lines_by_prefix = {
        line[:12]: line for line in longest_lines if len(set(line.split())) > 150
    }
    return list(lines_by_prefix.values())[:14]


def test_each_stage_retains_expected_documents(spark, medium_shop, clean_texts):
    *unique_texts, dup_text, null_id_text = clean_texts
    greek = (
        "Ο καιρός ήταν καλός, και περπάτησαν στην πόλη με τους φίλους τους ως το βράδυ."
    )
    records = [
        (n, f"{text}\n{FOOTER}", None, f"site{n}")
        for n, text in enumerate(unique_texts)
    ]
    # The spam text is synthetic.
    records += [
        (20, "WIN!! NOW!! " * 50),
        (21, None),
        (22, ""),
        (30, greek),
        (40, FOOTER),
    ]
    records += [
        (50, dup_text),
        (50, dup_text),
        (51, dup_text),
        (52, f"{dup_text} The end."),
    ]
    records += [(None, null_id_text)]
    docs_df, clean_ids = make_df(spark, CORPUS_SCHEMAS["documents"], records), {
        *range(12),
        50,
        None,
    }
    ids_by_stage = [
        clean_ids | {30, 40, 51, 52},
        clean_ids | {40, 51, 52},
        clean_ids | {51, 52},
        clean_ids,
        clean_ids,
    ]

    stage_outputs = []
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ids_by_stage, strict=True
    ):
        conflicting_df = docs_df.withColumns(
            dict.fromkeys(["score", "kept", "row", "ids"], F.lit("x"))
        )
        docs_df = materialize(stage(spark, conflicting_df, medium_shop), name)
        assert {doc_id for (doc_id,) in rows(docs_df, "doc_id")} == expected_ids, name
        stage_outputs.append(docs_df)

    *cleaned_dfs, packed_df = stage_outputs
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in cleaned_dfs)
    assert sorted(rows(cleaned_dfs[-1], "text", "n_chars")) == sorted(
        (t, len(t)) for t in clean_texts
    )
    assert packed_df.filter("start = 0").count() == len(clean_ids)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
