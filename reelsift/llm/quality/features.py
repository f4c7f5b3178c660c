"""Encode a document as a sparse feature vector: text statistics, then hashed metadata, then hashed words."""

import math
import string
import zlib
from collections.abc import Sequence

import numpy as np

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,",
    string.punctuation.encode().translate(None, b".,"),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MEMBERSHIP = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], np.float64
)
_NGRAM_SIZES = (2, 5)

NUM_STATISTICS = len(_BYTE_CLASSES) + len(_NGRAM_SIZES) + 10
METADATA_SLOTS = 1024


def feature_count(word_slots: int) -> int:
    return NUM_STATISTICS + METADATA_SLOTS + word_slots


def extract_document_features(
    text: bytes, metadata: Sequence[str], word_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and values for the full text. The first ``NUM_STATISTICS`` are always present, in order.

    Word features are the square root of relative term frequency, which gives them unit L2 norm.
    """
    hashes = np.fromiter(map(zlib.crc32, text.split()), np.uint32)
    word_buckets, counts = np.unique(hashes % word_slots, return_counts=True)
    meta_buckets = np.unique(
        np.array(
            [zlib.crc32(token.encode()) % METADATA_SLOTS for token in metadata],
            np.int32,
        )
    )
    indices = [
        np.arange(NUM_STATISTICS),
        meta_buckets + NUM_STATISTICS,
        word_buckets + (NUM_STATISTICS + METADATA_SLOTS),
    ]
    statistics = _structure_features(text, counts) + _repetition_features(hashes)
    values = [
        statistics,
        np.full(len(meta_buckets), 0.5),
        np.sqrt(counts / max(1, len(hashes))),
    ]
    return np.concatenate(indices).astype(np.int32), np.concatenate(
        values, dtype=np.float32
    )


def _structure_features(text: bytes, word_counts: np.ndarray) -> list[float]:
    num_bytes = max(1, len(text))
    num_words = max(1, int(word_counts.sum()))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / num_bytes
    lines = [line for line in map(bytes.strip, text.splitlines()) if line] or [b""]
    return [
        *(_BYTE_CLASS_MEMBERSHIP @ byte_freqs),
        byte_freqs @ byte_freqs,
        math.log(num_words),
        num_words**-0.5,
        math.log(num_bytes / num_words),
        math.log1p(len(word_counts)) / math.log1p(num_words),
        word_counts.max(initial=0) / num_words,
        math.log(num_bytes / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
    ]


def _repetition_features(hashes: np.ndarray) -> list[float]:
    """Return the rates of consecutive duplicate words and of duplicate n-grams, relative to the word count."""
    duplicate_counts = [np.count_nonzero(hashes[1:] == hashes[:-1])]
    ngram_hashes = hashes
    for n in range(2, max(_NGRAM_SIZES) + 1):
        ngram_hashes = ngram_hashes[:-1] * np.uint32(31) + hashes[n - 1 :]
        if n in _NGRAM_SIZES:
            sorted_hashes = np.sort(ngram_hashes)
            duplicate_counts.append(
                np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )
    return [count / max(1, len(hashes)) for count in duplicate_counts]
