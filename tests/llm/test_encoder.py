"""Tests for the ``TextEncoder`` word cache."""

from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa

from reelsift.llm import queries
from reelsift.llm.tokens import encoder as encoding
from reelsift.llm.tokens.encoder import TextEncoder, TokenizerSpec
from tests.llm.support import tokenizer_path


def byte_encoder() -> TextEncoder:
    return TextEncoder(
        TokenizerSpec.of_json(Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text())
    )


def generate_unique_texts(count: int) -> list[str]:
    """Generate ``count`` texts of 100 words each, with no word repeated within or across texts."""
    words = map("".join, product(ascii_lowercase, repeat=4))
    return [" ".join(islice(words, 100)) for _ in range(count)]


def ids_of(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    return [
        token_ids
        for _, batch in encoder.encode(pa.array(texts))
        for token_ids in batch.to_pylist()
    ]


def test_cache_miss_rate_is_low_for_large_vocabulary(monkeypatch):
    encoder = byte_encoder()
    texts = generate_unique_texts(4000)
    miss_counts = []
    expected = ids_of(encoder, texts)
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: miss_counts.append(len(words)) or encode_words(words),
    )
    assert ids_of(encoder, texts) == expected
    assert sum(miss_counts) < 40_000


def test_cache_collisions_and_overflow_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_SLOT_BITS", 6)
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 50)
    encoder = byte_encoder()
    for texts in (
        [""],
        generate_unique_texts(2),
        generate_unique_texts(5),
        ["x" * 200 + " aaab é"],
    ):
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert ids_of(encoder, texts) == expected
