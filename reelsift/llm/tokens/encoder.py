"""Executor-side text encoding with a word-level cache.

If no token can span the space after a word, a text's token ids are the concatenated ids of its words.
Most words a worker sees are repeats, so each distinct word is tokenized once and then read from the cache.
"""

import gc
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelsift.functions.arrays import flatten_list_column, concat_ranges
from reelsift.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    release_unused_memory,
    slice_by_text_bytes,
)

IDS = pa.list_(pa.int32())

# SentencePiece's marker for a space, followed by the byte-level markers for a space and a line feed.
METASPACE = "▁"
_BYTE_LEVEL_OPENERS = {" ": "Ġ", "\n": "Ċ"}
_BYTE_LEVEL_STOPS = ".,"
_BLANKS = [METASPACE, *(chr(code) for code in range(0x3001) if chr(code).isspace())]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_BYTES_AT_ONCE = 1 << 20
_WORDS_PER_LINE = 256
_LINES_PER_CALL = 64
_REMEMBERED_WORDS = 500_000
_SLOT_BITS = 22
_BYTE_WEIGHTS = np.random.default_rng(0).integers(1 << 32, size=64, dtype=np.uint32)


@dataclass(frozen=True)
class TokenizerSpec:
    """A serialized tokenizer and its word boundary rules.

    ``openers`` maps each whitespace character that starts a word to its marker in the vocabulary. If it is
    empty, words cannot be encoded independently. ``stops`` holds the characters that start a new token
    when they follow a letter. ``adds_space`` is true if the tokenizer prepends a space to every text.
    """

    definition: str
    openers: dict[str, str]
    stops: str = ""
    adds_space: bool = False

    @classmethod
    def of_json(cls, definition: str) -> "TokenizerSpec":
        """Build a spec from ``tokenizer.json`` content. Plain byte-level tokenizers use per-word encoding."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        boundary_chars = {*_BYTE_LEVEL_OPENERS, *_BYTE_LEVEL_STOPS}
        can_encode_by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                boundary_chars.isdisjoint(token["content"]) and not token["rstrip"]
                for token in config["added_tokens"]
            )
        )
        return cls(
            definition,
            _BYTE_LEVEL_OPENERS if can_encode_by_word else {},
            _BYTE_LEVEL_STOPS,
        )


class TextEncoder:
    """Produces the same ids as tokenizing each full text, without special tokens, truncation or padding.

    ``frugal`` trades speed for lower worker memory usage, for jobs that share executors with other stages.
    """

    def __init__(self, spec: TokenizerSpec, threads: int = 1, frugal: bool = True):
        self.frugal = frugal
        self._room = 1 if frugal else 3
        self.spec = spec
        self.tokenizer = _load_tokenizer(spec.definition, threads)
        # Unused hash slots point to cache index 0, which holds the empty word.
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], IDS)
        vocabulary = self.tokenizer.get_vocab()
        prefixes = tuple(spec.openers.values())
        self.largest_id = max(vocabulary.values())
        if spec.openers:
            self._opens_word = np.zeros(self.largest_id + 1, bool)
            self._opens_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.startswith(prefixes)
                ]
            ] = True
            # Whitespace lookup table, indexed by the two bytes preceding a position.
            self._ends_blank = np.zeros((256, 256), bool)
            for *leading_bytes, last_byte in (char.encode() for char in _BLANKS):
                self._ends_blank[
                    leading_bytes[-1] if leading_bytes else slice(None), last_byte
                ] = True

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield the row slice and per-text token ids of each size-bounded batch. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        for row_slice in slice_by_text_bytes(texts, self._room * _BYTES_AT_ONCE):
            yield row_slice, (
                self._encode_by_words(texts[row_slice])
                if self.spec.openers
                else self._tokenize(texts[row_slice])
            )
        if self.frugal:
            release_unused_memory()

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and each text's offset into it."""
        if self.spec.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = flatten_binary_column(texts)
        boundaries = self._word_cuts(data, offsets)
        return build_binary_column(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries.

        These are the text boundaries, any ``spec.openers`` character that follows non-whitespace and is not
        last in its text, and any ``spec.stops`` character that follows an ASCII letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        space_positions = _find_char_positions(self.spec.openers, data)
        punct_positions = _find_char_positions(self.spec.stops, data)
        is_boundary[
            space_positions[
                ~self._follows_blank(data, space_positions)
                & ~is_boundary[space_positions + 1]
            ]
        ] = True
        is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
        return np.flatnonzero(is_boundary)

    def _follows_blank(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._ends_blank[
            data.take(positions - 2, mode="clip"), data.take(positions - 1, mode="clip")
        ]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses.

        The cache keeps the first words a worker sees, which tend to include the most frequent ones.
        """
        slots = _hash_to_slots(words)
        cache_size = len(self._words)
        indices = self._places[slots]
        is_free = indices == 0
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        indices[is_miss] = cache_size + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids[:cache_size], self._encode_words(new_words)]
        )
        if (remaining_capacity := self._room * _REMEMBERED_WORDS - cache_size) > 0:
            self._words = pa.concat_arrays(
                [self._words, new_words[:remaining_capacity]]
            )
            should_cache = is_free & (indices < len(self._words))
            self._places[slots[should_cache]] = indices[should_cache]
        return self._ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, packing simple ones into shared lines and encoding the rest individually.

        A simple word is a single ``spec.openers`` character followed by visible text.
        """
        (data, offsets), prefix_chars = flatten_binary_column(words), "".join(
            self.spec.openers
        )
        has_single_prefix = pc.match_substring_regex(
            words, f"^[{prefix_chars}][^{prefix_chars}{METASPACE}]+$"
        )
        is_simple = has_single_prefix.to_numpy(
            zero_copy_only=False
        ) & ~self._follows_blank(data, offsets[1:])

        data, offsets = flatten_binary_column(words.filter(is_simple))
        lines = build_binary_column(
            data, np.append(offsets[:-1:_WORDS_PER_LINE], offsets[-1]), pa.string()
        )
        ids, _ = flatten_list_column(self._tokenize(self._without_added_space(lines)))
        simple_ids = _to_list_array(
            ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        )
        other_ids = self._tokenize(self._without_added_space(words.filter(~is_simple)))
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), len(simple_ids) + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays([simple_ids, other_ids]).take(indices)

    def _without_added_space(self, texts: pa.Array) -> pa.Array:
        return (
            pc.binary_replace_slice(texts, 0, 1, "") if self.spec.adds_space else texts
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[start : start + _LINES_PER_CALL]
            for start in range(0, len(texts), _LINES_PER_CALL)
        )
        encoded_batches = (
            self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            for batch in batches
        )
        return pa.array(
            (
                np.array(encoding.ids, np.int32)
                for encoding in chain.from_iterable(encoded_batches)
            ),
            IDS,
        )


def broadcast_encoder(
    spark: SparkSession, spec: TokenizerSpec, **options: int
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return a function that tasks call to get their worker's encoder."""
    broadcast = spark.sparkContext.broadcast({"spec": astuple(spec)})

    def get_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            # An encoder from an earlier job may not have been garbage collected yet.
            gc.collect()
            release_unused_memory()
            broadcast.value["encoder"] = TextEncoder(
                TokenizerSpec(*broadcast.value["spec"]), **options
            )
        return broadcast.value["encoder"]

    return get_encoder


def _load_tokenizer(definition: str, threads: int) -> Tokenizer:
    """Load a tokenizer that runs batches on a thread pool. The pool is sized once per process, on first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash each non-empty word to a cache slot. On a collision, only the first word is cached."""
    data, offsets = flatten_binary_column(words)
    weighted = (
        data * _BYTE_WEIGHTS[concat_ranges(0, np.diff(offsets)) % len(_BYTE_WEIGHTS)]
    )
    return np.add.reduceat(weighted, offsets[:-1], dtype=np.uint32) >> (32 - _SLOT_BITS)


def _find_char_positions(characters: Iterable[str], data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce([data == ord(character) for character in characters])
    )


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32())
    )
