"""Queries that apply the operators to the full corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.llm import exact_search, language, neighbours, quality
from starcart.llm.boilerplate import remove_boilerplate
from starcart.llm.crf import ChainModel
from starcart.llm.near_duplicates import find_near_duplicates
from starcart.llm.packing import pack_documents
from starcart.llm.pieces import decode_pieces, encode_pieces
from starcart.llm.shingles import JaccardSimilarity
from starcart.llm.tables import read_table
from starcart.llm.tokenizing import tokenizer_path
from starcart.operators.spread import spread

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY = 0.3


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 other embeddings by inner product for every 20th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings), _sample_query_vectors(embeddings)
    )


def exact_top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 20 matches for every 20th embedding after quantizing to steps of 1/64."""
    quantized = exact_search.quantize("embedding", 64)
    embeddings = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return exact_search.exact_top_k(_sample_query_vectors(embeddings), embeddings)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict document languages and language spans, holding a third out of training."""
    predictions = language.identify_languages(
        _read_documents(spark, sf_dir), build_language_model(spark, sf_dir)
    )
    return predictions.select(
        "doc_id", _is_language_held_out(), "lang_pred", "score", "spans"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document and line quality, holding a fifth of the documents out of training."""
    scored = quality.score_quality(
        _read_documents(spark, sf_dir), build_quality_model(spark, sf_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_quality_held_out(), "score", predicted, "line_scores"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over word bigrams."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), JaccardSimilarity(words=2, percent=80)
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_path(BYTE_BPE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the lines that occur in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, sf_dir, "documents"))
    n_removed = F.array_size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", "text", "n_lines", n_removed)


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_file = tokenizer_path(PIECE_MODEL)
    decoded = decode_pieces(
        encode_pieces(_read_documents(spark, sf_dir), model_file), model_file
    )
    is_lossless = F.col("decoded").eqNullSafe(F.col("text")).alias("is_lossless")
    return decoded.select(
        "doc_id", "ids", F.array_size("ids").alias("n_pieces"), is_lossless
    )


def build_language_model(spark: SparkSession, sf_dir: str) -> language.LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return language.train_language_model(
        _read_documents(spark, sf_dir).filter(~_is_language_held_out())
    )


def build_quality_model(spark: SparkSession, sf_dir: str) -> ChainModel:
    """Train the quality model on the labels that are not held out."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_quality_held_out())
    return quality.train_quality_model(read_table(spark, sf_dir, "documents"), labels)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "documents"))


def _sample_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % 20 == 0)


def _is_held_out(folds: int, fold: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")


def _is_language_held_out() -> Column:
    return _is_held_out(folds=3, fold=1)


def _is_quality_held_out() -> Column:
    return _is_held_out(folds=5, fold=0)
