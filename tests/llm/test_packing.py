import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelsift.llm import queries
from reelsift.llm.packing.documents import assemble_sequences, pack_documents
from reelsift.llm.packing.recipes import (
    find_exact_combinations,
    pack_greedily,
    plan_recipes,
    solve_repeats,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    read_table_rows,
    tables_dir,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import frame, rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's length, asserting that IDs are consecutive from 0 and pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]


def test_finds_all_exact_combinations_of_observed_lengths():
    histogram = np.array([0, 1, 1, 0, 1, 1, 1, 1, 0, 1, 1, 1, 1])
    candidates = combinations_with_replacement([*np.flatnonzero(histogram)[::-1], 0], 3)
    assert sorted(map(tuple, find_exact_combinations(histogram, 3))) == sorted(
        c for c in candidates if sum(c) == 12
    )


def test_repeat_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(0).integers(0, 2000, 47), 0])
    combinations = find_exact_combinations(histogram, 3)
    matrix = np.stack([np.bincount(row, minlength=49) for row in combinations], axis=1)[
        1:
    ]
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.1
        and np.abs(neg_gradient[repeats > 0]).max() < 0.1
    )


def test_least_squares_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert plan_recipes(histogram, 3) == {(4, 3, 3): 1000}
    assert pack_greedily(histogram.tolist()).total() == 1167


@pytest.mark.parametrize("scale", [1, 10**8])
def test_recipes_use_every_piece_once_with_little_padding(scale):
    lengths = np.random.default_rng(1).lognormal(5, 1, 20_000).astype(int) % 255 + 1
    histogram = np.bincount(lengths, minlength=257) * scale
    recipes = plan_recipes(histogram, 3)
    assert np.array_equal(
        sum(np.bincount(r, minlength=257) * count for r, count in recipes.items()),
        histogram,
    )
    assert (
        max(map(sum, recipes)) <= 256
        and lengths.sum() * scale > 0.998 * 256 * recipes.total()
    )


def test_packed_pieces_covers_every_token_once_with_little_padding(spark, ids_of):
    pieces = queries.packed_pieces(spark, tables_dir()).collect()
    token_counts = Counter()
    tokens_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_table_rows("documents")
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


@pytest.mark.parametrize(
    "max_padding, sequences, pieces", [(1.0, 30, 30), (0.02, 19, 45)]
)
def test_splits_unpackable_remainders_unless_padding_is_allowed(
    spark, max_padding, sequences, pieces
):
    documents = frame(spark, DOCUMENTS_SCHEMA, *((i, " the" * 39) for i in range(30)))
    packed = pack_documents(
        documents, tokenizer_path(queries.BYTE_TOKENIZER), 64, max_padding=max_padding
    ).collect()
    assert (len(sequence_lengths(packed)), len(packed)) == (sequences, pieces)


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    documents = [(i, generate_text(i, 3 * i)) for i in range(60)]
    documents += [
        (70, None),
        (71, generate_text(0, 20_000)),
        (72, " the" * 47),
        (73, "twice"),
        (73, "twice"),
        (None, "no id"),
    ]
    df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, *documents))
    sequences = assemble_sequences(
        pack_documents(df, tokenizer_path(queries.BYTE_TOKENIZER), 48), 48, pad_id=-1
    )
    tokens_by_doc = defaultdict(list)
    for sequence in sequences.collect():
        assert (
            set(sequence.input_ids[sequence.n_tokens :]) <= {-1}
            and len(sequence.input_ids) <= 48
        )
        for piece in sequence.pieces:
            tokens_by_doc[piece.doc_id] += enumerate(
                sequence.input_ids[piece.offset :][: piece.length], piece.start
            )
    for doc_id, text in documents:
        assert sorted(tokens_by_doc[doc_id]) == sorted(
            [*enumerate(ids_of(text))] * documents.count((doc_id, text))
        )


def test_preserves_token_ids_wider_than_16_bits(spark, ids_of):
    pieces = pack_documents(
        frame(spark, DOCUMENTS_SCHEMA, (1, "a b c")),
        tokenizer_path(queries.BYTE_TOKENIZER),
        8,
        70_000,
    )
    assert assemble_sequences(pieces, 8).first().input_ids == [
        *ids_of("a b c")[:-1],
        70_000,
    ]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    schema = "doc_id int, start int, length int, ids binary, sequence_id int, offset int, is_whole boolean"
    pieces = frame(
        spark,
        schema,
        *((n, 0, n, np.full(n, 7, "<u4").tobytes(), n, 0, n == 8) for n in (3, 4, 8)),
    )
    sequences = rows(assemble_sequences(pieces, 8), "n_tokens", "input_ids")
    assert sequences == [(3, [7] * 3 + [0] * 5), (4, [7] * 4), (8, [7] * 8)]
