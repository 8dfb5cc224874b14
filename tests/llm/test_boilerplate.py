"""Tests for cross-site boilerplate removal, validated against exact counts."""

from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.boilerplate import remove_boilerplate
from tests.llm.support import assert_matches_sql
from tests.support import assert_same_rows, make_df, rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_removes_only_lines_meeting_distinct_site_threshold(spark, like_a_cluster):
    unique_lines = [f"line {i}" for i in range(50_000)]
    cases = [
        (
            1,
            "Cookies\nours\n\n  Cookies\r\ntwo sites",
            "a",
            "ours\n\ntwo sites",
            [0, 3],
        ),
        (2, "ours\ntwo sites\n", "a", "ours\ntwo sites\n", []),
        (3, "two sites\n\nCookies", "b", "two sites\n", [2]),
        *[(4, "Cookies", "c", "", [0])] * 3,
        (4, "cookies\n", "c", "cookies\n", []),
        (None, "two sites\nCookies", None, "two sites", [1]),
        (5, None, "d", None, []),
        (6, "", "d", "", []),
        (
            7,
            "\n".join([*unique_lines, "Cookies"]),
            "a",
            "\n".join(unique_lines),
            [50_000],
        ),
    ]
    extra_cols = ["row", "lines", "site", "removed", "a.b"]
    docs_df = make_df(spark, DOCS_SCHEMA, [case[:3] for case in cases])
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in [*extra_cols, "n_lines"]}
    )

    cleaned_df = remove_boilerplate(docs_df, min_sites=3)

    assert cleaned_df.columns == [*docs_df.columns, "removed_lines", "only_boilerplate"]
    expected = []
    for doc_id, text, site, cleaned, removed in cases:
        n_lines = 0 if text is None else text.count("\n") + 1
        expected.append(
            (
                doc_id,
                cleaned,
                site,
                *extra_cols,
                n_lines,
                removed,
                bool(removed) and not cleaned,
            )
        )
    assert_same_rows(rows(cleaned_df), expected)


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [5, *range(280, 321), 590]
    texts = [
        "\n".join(
            f"on {count} sites"
            for count in site_counts
            if (site + 7 * count) % 600 < count
        )
        for site in range(600)
    ]
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(site, text, f"site{site}") for site, text in enumerate(texts)],
    )
    cleaned_rows = rows(remove_boilerplate(docs_df, min_sites=300, precision=7), "text")
    remaining_lines = {line for (text,) in cleaned_rows for line in text.splitlines()}
    assert remaining_lines == {
        f"on {count} sites" for count in site_counts if count < 300
    }


def test_boilerplate_removal_matches_reference_sql(spark, medium_shop):
    cleaned_df = queries.texts_without_boilerplate(spark, medium_shop)
    assert_matches_sql(cleaned_df, "texts_without_boilerplate", medium_shop)
