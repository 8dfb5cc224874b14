"""Remove boilerplate lines repeated across many sites, such as cookie notices and licence footers.

Lines are filtered by site frequency, the number of distinct sites that contain them, so repetition
within a site has no effect. Site frequency is estimated with a HyperLogLog sketch per line, which
is partially aggregated before the shuffle and stays small even for a line on a million sites. An
exact distinct count is computed only for lines whose estimate is within the error margin of the
threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.operators.joins import lookup_join
from starcart.sources.scratch import ScratchSpace, materialize

# Lines and rows are each keyed by two 64-bit hashes; one would collide in a very large corpus.
_LINE_KEY_COLUMNS = ["line_hash", "line_check"]
_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
_WHITESPACE = " \t\r\f\v"
_STANDARD_ERRORS = 5


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 10, precision: int = 12
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each ``doc_id``'s ``text``.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. Sketches
    have ``2 ** precision`` registers. All rows are retained, with three added columns: ``n_lines``
    (the original line count), ``removed_lines`` (zero-based positions of the removed lines) and
    ``only_boilerplate`` (whether removal left the text blank).

    Blank lines are preserved, and a text with all lines removed becomes empty. Null text stays
    null, with 0 lines. Null sites do not count towards site frequency, but their rows are still
    cleaned, as are rows with a null or duplicate id. Duplicate rows do not increase site frequency.
    Texts are never truncated.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.materialize(_extract_line_occurrences(docs, site_col))
        boilerplate = _find_boilerplate_hashes(lines, min_sites, precision, scratch)
        matches_by_doc = lookup_join(
            lines, boilerplate, _LINE_KEY_COLUMNS, "left_semi"
        ).groupBy(*_ROW_KEY_COLUMNS)
        positions = F.sort_array(F.collect_set("position")).alias("removed")
        removals = materialize(matches_by_doc.agg(positions), "boilerplate")

    # Pack the input row into a struct to avoid name collisions with intermediate columns.
    keyed = docs.select(F.struct("*").alias("row"), *_row_key())
    with_lines = lookup_join(keyed, removals, _ROW_KEY_COLUMNS, "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    lines, removed = F.col("lines"), F.col("removed")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), removed
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda pos: lines[pos]), "\n"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce("cleaned", "row.text"))
        .withField("n_lines", F.coalesce(F.array_size(lines), F.lit(0)))
        .withField("removed_lines", F.coalesce(removed, F.array().cast("array<int>")))
        .withField(
            "only_boilerplate",
            F.btrim("cleaned", F.lit(f"{_WHITESPACE}\n")).eqNullSafe(""),
        )
    )
    cleaned_docs = with_lines.withColumn(
        "cleaned", F.when(removed.isNotNull(), cleaned_text)
    )
    return cleaned_docs.select(row.alias("row")).select("row.*")


def _row_key() -> list[Column]:
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _ROW_KEY_COLUMNS)
    ]


def _extract_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line with its row key, site hash, position and hashes."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site")
    keyed = docs.select(*_row_key(), site_hash, F.split("text", "\n").alias("lines"))
    exploded = keyed.select(
        *_ROW_KEY_COLUMNS, "site", F.posexplode("lines").alias("position", "line")
    )
    line = F.btrim("line", F.lit(_WHITESPACE))
    hashes = (
        F.xxhash64(F.lit(seed), line).alias(name)
        for seed, name in enumerate(_LINE_KEY_COLUMNS)
    )
    return exploded.filter(line != "").select(
        *_ROW_KEY_COLUMNS, "site", "position", *hashes
    )


def _find_boilerplate_hashes(
    lines: DataFrame, min_sites: int, precision: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the hashes of lines that occur on at least ``min_sites`` distinct sites."""
    margin = max(_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites, 1)
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("site", precision)
    ).alias("spread")
    estimates = lines.groupBy(*_LINE_KEY_COLUMNS).agg(approx_site_count)
    candidates = scratch.materialize(
        estimates.filter(F.col("spread") >= min_sites - margin)
    )
    is_above_margin = F.col("spread") > min_sites + margin
    confirmed = (
        lookup_join(
            lines, candidates.filter(~is_above_margin), _LINE_KEY_COLUMNS, "left_semi"
        )
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.count_distinct("site").alias("spread"))
        .filter(F.col("spread") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin).union(confirmed).select(*_LINE_KEY_COLUMNS)
    )
