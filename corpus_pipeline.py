"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return exactly the columns of ``documents``. The two classifiers are trained on
the labelled tables in the data directory ``sf_dir``. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.boilerplate import remove_boilerplate
from starcart.llm.language import identify_languages
from starcart.llm.near_duplicates import drop_near_duplicates
from starcart.llm.packing import pack_documents
from starcart.llm.quality import score_quality
from starcart.llm.tables import DOCUMENT_COLUMNS, read_table
from starcart.llm.tokenizing import tokenizer_path
from starcart.operators.spread import spread
from starcart.session import build_session
from starcart.sources.scratch import ScratchSpace, materialize, get_run_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null, empty and blank texts."""
    scored = score_quality(docs, queries.build_quality_model(spark, sf_dir))
    return scored.filter(F.col("score") >= queries.MIN_QUALITY).select(
        *DOCUMENT_COLUMNS
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not mostly in one language known to the model.

    The ``lang`` column is neither read nor changed.
    """
    identified = identify_languages(docs, queries.build_language_model(spark, sf_dir))
    return identified.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``.

    Documents containing only boilerplate are dropped. Null and blank texts pass through unchanged.
    """
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS))
    remaining = cleaned.filter(~F.col("only_boilerplate"))
    return remaining.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Duplicate rows collapse into one. Texts without words and rows without an id are never matched
    as near-duplicates.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token ids into sequences of 1,024. Null text is treated as empty."""
    pieces = pack_documents(docs, tokenizer_path(queries.BYTE_BPE))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing to Parquet between stages."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    *early_stages, (last_table, last_cleaning_stage), (_, packing_stage) = STAGES
    # Intermediate tables are deleted on exit, except the one that backs the returned DataFrame.
    with ScratchSpace(spark) as scratch:
        for _, stage in early_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        docs = materialize(last_cleaning_stage(spark, docs, sf_dir), last_table)
    return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with get_run_folder(spark):
        run(spark, args.data_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
