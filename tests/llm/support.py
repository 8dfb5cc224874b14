"""Helpers for building small test corpora, and brute-force reference implementations."""

import random
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcart.crosscheck import sql_for
from tests.support import assert_same_rows

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int",
}

# Edge cases that commonly break tokenizers and splitters. The malformed texts are synthetic.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "  leading and trailing  ",
    "it's they're I'LL ''s 3.14 1,000",
    "tabs\tand\r\nreturns \n \n x",
    "no\xa0break \xa0 thin\N{THIN SPACE}space \x85 \x1c \x1f end",
    "naïve café ÆØÅ straße İstanbul e\N{COMBINING ACUTE ACCENT} ﬁne",
    "中文和日本語のテキスト 한국어 русский عربى हिन्दी",
    "emoji 😀👍🏽 \0 \U0010ffff \U00030000 \N{REPLACEMENT CHARACTER}",
    "a <|endoftext|> b<|endoftext|><s></s><unk> <0x41>",
    "a" * 3_000,
    " " * 70 + "=" * 70,
]


def read_table_rows(data_dir, table_name):
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(data_dir, **tables):
    """Write corpus tables from row tuples (empty if omitted) and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, record)) for record in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(df, query_name, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the named query in DuckDB."""
    with duckdb.connect() as connection:
        for view in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(sql_for(query_name)).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_components(texts, shingle_size, threshold_pct=80):
    """Map each ID to the minimum ID in its connected component, using all-pairs Jaccard."""
    sets = {doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}
