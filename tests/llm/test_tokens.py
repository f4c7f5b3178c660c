import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from reelsift.llm import queries
from reelsift.llm.tokens import encoder
from reelsift.llm.tokens.encoder import TextEncoder, TokenizerSpec
from reelsift.llm.tokens.piece_codec import PieceCodec
from reelsift.llm.tokens.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from reelsift.schema import InvalidDataError
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    read_table_rows,
    tables_dir,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import frame, rows

FRAGMENTS = [
    *"  \n\t\r\x00\xa0\x85\u2003\u3000▁éà😀中ǅ1.,'",
    " " * 17,
    "the",
    " the",
    "'s",
    "ing",
    "aaa",
    "abab",
]
SPECIAL_TOKENS = ["<s>", "<unk>", "<0x41>", "<|endoftext|>"]


def generate_edge_case_texts(fragments: list[str], count: int = 1500) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def encode_in_batches(spec: TokenizerSpec, texts: list[str]) -> list[list[int]]:
    """Encode texts in batches with one encoder so that later batches exercise its word cache."""
    text_encoder = TextEncoder(spec)
    batches = (pa.array(texts)[i : i + 100] for i in range(0, len(texts), 100))
    return [
        ids
        for batch in batches
        for _, encoded in text_encoder.encode(batch)
        for ids in encoded.to_pylist()
    ]


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_sentencepiece_model(
    algorithm: int, byte_fallback: bool, normalizer: bytes
) -> bytes:
    rng = random.Random(algorithm)
    subwords = dict.fromkeys(
        [*"▁abc<", "ab", "bc", "ca", "▁a", "▁b", "abc", "▁ab", "cab", "▁abc", "bca"]
    )
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("[sep]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(subword, rng.uniform(-9, -3), NORMAL) for subword in subwords]
    serialized_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(serialized_pieces)
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, algorithm)
            + encode_protobuf_field(35, byte_fallback),
        )
        + encode_protobuf_field(3, normalizer)
    )


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoder, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    texts = generate_edge_case_texts(FRAGMENTS + SPECIAL_TOKENS)
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_in_batches(TokenizerSpec.of_json(tokenizer_json), texts) == [
        encoding.ids for encoding in expected
    ]


def test_empty_and_null_texts_encode_to_empty_lists():
    spec = TokenizerSpec.of_json(
        Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text()
    )
    assert encode_in_batches(spec, ["", None]) == [[], []]


def test_converted_model_encoding_matches_sentencepiece():
    model_proto = Path(tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    texts = generate_edge_case_texts(FRAGMENTS + SPECIAL_TOKENS)
    texts += [f"x{character * count}y" for character in " -a" for count in range(70)]
    assert encode_in_batches(
        PieceModel.parse(model_proto).spec(), texts
    ) == SentencePieceProcessor(model_proto=model_proto).encode(texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "rule, adds_space, trims",
    [("nmt_nfkc", 1, 1), ("", 1, 1), ("", 1, 0), ("", 0, 0), ("", 0, 1)],
)
def test_conversion_preserves_scores_normalizers_and_byte_fallback(
    algorithm, byte_fallback, rule, adds_space, trims
):
    normalizer_spec = (
        SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        if rule
        else b""
    )
    model_proto = build_sentencepiece_model(
        algorithm,
        byte_fallback,
        normalizer_spec
        + encode_protobuf_field(3, adds_space)
        + encode_protobuf_field(4, trims),
    )
    texts = generate_edge_case_texts(
        [*"aabbcc   \n\u3000▁ａé😀", "[sep]", *SPECIAL_TOKENS], 400
    )
    assert encode_in_batches(
        PieceModel.parse(model_proto).spec(), texts
    ) == SentencePieceProcessor(model_proto=model_proto).encode(texts)


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"plain text",
        build_sentencepiece_model(UNIGRAM, False, b"")[:-12],
        build_sentencepiece_model(3, False, b""),
    ],
    ids=len,
)
def test_rejects_malformed_or_unsupported_model(content):
    with pytest.raises(InvalidDataError):
        PieceModel.parse(content)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))


def test_piece_tokens_query_encodes_and_round_trips_every_document(spark, original):
    expected = sorted(
        (row["doc_id"], original.encode(row["text"]))
        for row in read_table_rows("documents")
    )
    assert rows(queries.piece_tokens(spark, tables_dir())) == [
        (doc_id, ids, len(ids), True, True) for doc_id, ids in expected
    ]


def test_encode_verified_handles_edge_case_rows(spark, codec, original):
    long_text = generate_text(3, 150_000)
    documents_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        (1, None),
        (2, ""),
        (3, long_text),
        (4, " 😀"),
        (4, " 😀"),
        (None, "a▁b"),
    )
    actual = rows(
        codec.encode_verified(with_conflicting_columns(documents_df)),
        "doc_id",
        "ids",
        "parity",
        "round_trip",
    )
    assert actual == [
        (1, None, True, True),
        (2, [], True, True),
        (3, original.encode(long_text), True, True),
        *[(4, original.encode(" 😀"), True, True)] * 2,
        (None, original.encode("a b"), True, False),
    ]
    assert codec.encode_verified(documents_df.limit(0)).isEmpty()


def test_encode_and_decode_column_functions_round_trip(spark, codec):
    texts = [
        None,
        *generate_edge_case_texts(
            [fragment for fragment in FRAGMENTS + SPECIAL_TOKENS if fragment != "▁"],
            200,
        ),
    ]
    encoded_df = frame(spark, DOCUMENTS_SCHEMA, *enumerate(texts)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    assert rows(encoded_df.select("doc_id", codec.decode("ids"))) == list(
        enumerate(texts)
    )


def test_decoding_control_and_unknown_ids_matches_sentencepiece(spark, codec, original):
    token_ids = original.encode("Hello there")
    sequences = [1, *token_ids, 2], [0, *token_ids], [*token_ids, -1, None, 99_999]
    encoded_df = frame(spark, "no int, ids array<int>", *enumerate(sequences))
    expected = original.decode(
        [[1, *token_ids, 2], [0, *token_ids], [*token_ids, 0, 0, 0]]
    )
    assert rows(encoded_df.select("no", codec.decode("ids"))) == list(
        enumerate(expected)
    )
