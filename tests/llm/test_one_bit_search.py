import numpy as np
import pytest

from reelsift.llm import queries
from reelsift.llm.one_bit_search import OneBitIndex, Quantizer
from reelsift.session import BLOCK_ENTRIES
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    read_table_rows,
    tables_dir,
    with_conflicting_columns,
)
from tests.support import frame, rows, settings


def exact_neighbors(
    vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> set[tuple[int, int]]:
    def find_top_k(query_id: int) -> list[int]:
        return sorted(
            set(vectors) - {query_id},
            key=lambda vec_id: (-vectors[query_id] @ vectors[vec_id], vec_id),
        )[:k]

    return {
        (query_id, vec_id) for query_id in query_ids for vec_id in find_top_k(query_id)
    }


def assert_close_to_exact(
    actual: list[tuple], vectors: dict[int, np.ndarray], query_ids: list[int], k: int
):
    expected = exact_neighbors(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.98 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)


def test_nearest_embeddings_has_high_recall(spark):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows("embeddings")
    }
    actual = rows(queries.nearest_embeddings(spark, tables_dir()))
    assert_close_to_exact(
        actual, vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )


def test_recall_holds_across_blocks_of_uncentered_vectors_with_unequal_norms(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(1500, 24)) + 2) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[1000:] = matrix[7]
    df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        *((vec_id, row, 0) for vec_id, row in enumerate(matrix.tolist())),
    )
    with settings(
        spark,
        {BLOCK_ENTRIES: 10_000, "spark.sql.execution.arrow.maxRecordsPerBatch": 100},
    ):
        actual = rows(
            OneBitIndex.build(df, min_bits=64).search(df.filter("vec_id % 4 = 0"), 5)
        )
    assert_close_to_exact(actual, dict(enumerate(matrix)), list(range(0, 1500, 4)), 5)


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(1)
    quantizer = Quantizer({}, 128, seed=3)
    query = np.eye(40)[:1]
    vectors = rng.normal(size=(4000, 40)) + 3 * query
    codes, norms, alignments = quantizer.encode(vectors)
    signs = (2.0 * np.unpackbits(codes, axis=1) - 1) / 128**0.5
    errors = norms / alignments * (signs @ quantizer.rotate(query)[0]) - vectors[:, 0]
    assert codes.shape == (4000, 16)
    assert abs(errors.mean()) < 0.1
    assert (
        np.mean(np.abs(errors) > 2.5 * norms * np.sqrt((alignments**-2 - 1) / 127))
        < 0.02
    )


def test_search_handles_ties_invalid_vectors_duplicates_and_mixed_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, float("nan")],
        [9.0, float("inf")],
        [9.0, -np.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (5, [-1e200, 0.0]),
    ]
    edge_cases = [
        (None, [7.0, 0.0]),
        (6, [1.0, 1.0, 1.0]),
        (7, [1.0, 2.0, 3.0]),
        (8, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(
        frame(spark, "vec_id bigint, embedding array<double>", *valid_rows, *edge_cases)
    )
    result_df = OneBitIndex.build(df).search(
        df.filter("vec_id = 1 OR vec_id >= 7").union(df.limit(1)), 20
    )
    assert rows(result_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 5, -1e200),
        (7, 1, 6, 6.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, EMBEDDINGS_SCHEMA)
    result_df = OneBitIndex.build(empty_df).search(empty_df, 3)
    assert result_df.isEmpty()
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
