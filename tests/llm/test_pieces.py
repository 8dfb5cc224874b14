"""Parity tests between the transducers and SentencePiece, for BPE and unigram models."""

import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starcart.llm import queries
from starcart.llm.piece_model import PieceType, read_piece_model
from starcart.llm.pieces import decode_pieces, encode_pieces
from starcart.llm.tokenizing import tokenizer_path
from starcart.llm.transducer import Transducer
from tests.llm.support import EDGE_CASE_TEXTS, random_words, read_table_rows
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def transducer(model_file):
    return Transducer(read_piece_model(Path(model_file).read_bytes()))


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_vocabulary(entries):
    """Serialize (text, score, type) entries as the vocabulary of a SentencePiece model protobuf."""
    return b"".join(
        field(
            1,
            field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in entries
    )


def random_pieces(rng):
    piece_texts = {"▁", *"abcfié"} | {
        "▁" * rng.randrange(2) + "".join(rng.choices("abcd", k=rng.randint(2, 4)))
        for _ in range(120)
    }
    return [
        (text, -rng.randint(8, 80) / 8, PieceType.NORMAL)
        for text in sorted(piece_texts)
    ]


def build_unigram_model(pieces, byte_fallback):
    """Build a serialized unigram model with the standard NFKC normalizer."""
    entries = [("<unk>", 0, PieceType.UNKNOWN), ("<s>", 0, PieceType.CONTROL), *pieces]
    entries += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    trainer_spec = field(2, bytes([0x98, 0x02, byte_fallback]))
    return (
        serialize_vocabulary(entries)
        + trainer_spec
        + normalizer.serialized_model_proto()
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(text=st.text() | st.text("aeinrst ▁.=-\n1é", max_size=60))
def test_shortest_path_matches_bpe_encoding(transducer, library, text):
    assert transducer.encode([text])[0].tolist() == library.encode(text)


def test_edge_case_texts_round_trip(spark, model_file, library):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "twice",
        "twice",
        " ".join(random_words(2_000, seed=8) * 90),
    ]
    docs_df = make_df(spark, "text string", [(text,) for text in texts]).withColumn(
        "ids", F.lit("old")
    )

    def round_trip(df):
        return rows(
            decode_pieces(encode_pieces(df, model_file), model_file), "ids", "decoded"
        )

    assert round_trip(docs_df) == [
        (None if t is None else library.encode(t), t) for t in texts
    ]
    assert round_trip(docs_df.limit(0)) == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(9)
    id_pool = [*range(262), 28_705, 28_705, *rng.sample(range(32_000), 100)]
    sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(400)] + [
        [1, 28_705, 261]
    ]
    ids_df = make_df(
        spark, "ids array<int>", [(ids,) for ids in [*sequences, [-1, None, 32_000]]]
    )
    decoded = [text for (text,) in rows(decode_pieces(ids_df, model_file), "decoded")]
    assert decoded == [*map(library.decode, sequences), library.decode([0, 0, 0])]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_model_with_normalization_matches_sentencepiece(
    spark, tmp_path, byte_fallback
):
    rng = random.Random(10)
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(random_pieces(rng), byte_fallback))
    reference = SentencePieceProcessor(model_file=str(path))
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aabbccd  xﬁＡｂ\n", k=30)) for _ in range(300)
    ]

    encoded_df = encode_pieces(
        make_df(spark, "text string", [(text,) for text in texts]), str(path)
    )

    expected = [(ids, reference.decode(ids)) for ids in map(reference.encode, texts)]
    assert rows(decode_pieces(encoded_df, str(path)), "ids", "decoded") == expected


@pytest.mark.parametrize("is_bpe", [False, True])
def test_overlapping_user_defined_symbols_match_sentencepiece(
    spark, tmp_path, model_file, is_bpe
):
    rng = random.Random(11)
    symbols = ["<sep>", "<sep>a", "p>ab<", "ﬁＡ", "\t\t", "▁<x", "ac.d"]
    unigram_model = build_unigram_model(random_pieces(rng), byte_fallback=False)
    base_model = Path(model_file).read_bytes() if is_bpe else unigram_model
    path = tmp_path / "symbols.model"
    path.write_bytes(
        base_model
        + serialize_vocabulary((text, 0, PieceType.USER_DEFINED) for text in symbols)
    )
    reference = SentencePieceProcessor(model_file=str(path))
    fragments = [*symbols, *"aabcd  <xﬁ\t", "<se", "c.d"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_000)]

    encoded_df = encode_pieces(
        make_df(spark, "text string", [(text,) for text in texts]), str(path)
    )

    expected = [(ids, reference.decode(ids)) for ids in map(reference.encode, texts)]
    assert rows(decode_pieces(encoded_df, str(path)), "ids", "decoded") == expected


def test_rejects_model_with_unused_pieces():
    with pytest.raises(ValueError, match="unused"):
        read_piece_model(build_unigram_model([("ab", 0, PieceType.UNUSED)], False))


def test_corpus_token_ids_match_sentencepiece(spark, small_shop, library):
    docs = read_table_rows(small_shop, "documents")
    expected = {row["doc_id"]: library.encode(row["text"]) for row in docs}
    actual = sorted(rows(queries.piece_encodings(spark, small_shop)))
    assert actual == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]
