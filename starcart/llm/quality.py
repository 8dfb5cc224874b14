"""Score document quality with a conditional random field that labels each line good or bad.

Each line is scored on its own features and those of adjacent lines, and consecutive lines tend to
share a label. A short heading is therefore labelled good within prose but bad within spam.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcart.llm.characters import lengths_to_offsets
from starcart.llm.crf import ChainModel, fit_chain_model
from starcart.llm.line_features import FEATURES, LineFeatures
from starcart.llm.tasks import add_columns, sanitise_utf8
from starcart.sources.scratch import ScratchSpace

_RESULT_SCHEMA = "score double, line_scores array<double>"
_DOCUMENTS_PER_CHAIN = 2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 200_000,
    l2_penalty: float = 3.0,
) -> ChainModel:
    """Fit on a sample of ``doc_id, text`` rows whose ``labels.quality`` is 1 (good) or 0 (bad).

    Whole documents are sampled by id hash, up to ``max_documents`` documents and ``max_lines``
    lines in total. Lines inherit their document's label. Documents are concatenated in pairs so
    that the training data also contains transitions between labels.

    Null ids, texts and labels are ignored. Ids are deduplicated, keeping the lowest label. With no
    training examples, the model scores every line 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    matched_labels = deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = F.broadcast(
        matched_labels.orderBy(*sample_order).limit(max_documents)
    )
    sample = docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    features = add_columns(
        sample, [sanitise_utf8("text")], "levels binary", _extract_line_features
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.materialize(
            features.groupBy("doc_id", "quality").agg(F.min("levels").alias("levels"))
        )
        line_counts = examples.select(
            "doc_id", (F.length("levels") / len(FEATURES)).alias("lines")
        )
        # The unpartitioned window holds only one line count per sampled document.
        cumulative_lines = F.sum("lines").over(Window.orderBy(*sample_order))
        eligible = line_counts.filter(F.col("lines") <= max_lines).withColumn(
            "so_far", cumulative_lines
        )
        training_set = examples.join(
            eligible.filter(F.col("so_far") <= max_lines), "doc_id"
        )
        return _fit_model(
            training_set.select("so_far", "quality", "levels")
            .toArrow()
            .sort_by("so_far"),
            l2_penalty,
        )


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and the ``text``'s ``score``.

    The score is the mean of the line scores, weighted by non-whitespace character count.
    It is 0 for a null, empty or blank text. Texts are never truncated, and duplicate rows
    get the same result.
    """
    return add_columns(
        docs, [sanitise_utf8("text")], _RESULT_SCHEMA, partial(_score_batch, model)
    )


def _extract_line_features(texts: pa.Array) -> list[list[bytes]]:
    features = LineFeatures(texts)
    return [
        [
            levels.tobytes()
            for levels in np.split(features.levels, features.offsets[1:-1])
        ]
    ]


def _fit_model(examples: pa.Table, l2_penalty: float) -> ChainModel:
    packed_levels = examples["levels"].to_pylist()
    levels = np.frombuffer(b"".join(packed_levels), np.uint8).reshape(-1, len(FEATURES))
    line_counts = np.fromiter(map(len, packed_levels), np.int64) // len(FEATURES)
    labels = np.repeat(examples["quality"].to_numpy().astype(np.int64), line_counts)
    chain_offsets = np.append(
        lengths_to_offsets(line_counts)[:-1:_DOCUMENTS_PER_CHAIN], len(labels)
    )
    return fit_chain_model(levels, labels, chain_offsets, l2_penalty)


def _score_batch(model: ChainModel, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    features = LineFeatures(texts)
    line_scores = model.marginals(features.levels, features.offsets)
    weighted_sums = np.add.reduceat(
        line_scores * features.lengths, features.offsets[:-1]
    )
    doc_lengths = np.add.reduceat(features.lengths, features.offsets[:-1])
    return weighted_sums / np.maximum(doc_lengths, 1), pa.ListArray.from_arrays(
        features.offsets, line_scores
    )
