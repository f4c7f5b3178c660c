import numpy as np
import pytest

from reelsift.llm import queries
from reelsift.llm.range_join import choose_pivots, find_near_duplicate_vectors
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    reference_components,
    read_table_rows,
    tables_dir,
    with_conflicting_columns,
)
from tests.support import frame, rows


def brute_force_clusters(
    matrix: np.ndarray, labels: np.ndarray, min_cosine: float
) -> list[tuple]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in components.items()
    ]


@pytest.mark.parametrize(
    "dimensions, min_cosine, tile_rows",
    [(4, 0.98, 8192), (3, 0.995, 25), (16, 0.7, 60)],
)
def test_each_edge_is_counted_once_across_cells_cores_and_tiles(
    spark, dimensions, min_cosine, tile_rows
):
    rng = np.random.default_rng(dimensions)
    matrix = rng.normal(size=(900, dimensions))
    matrix[600:800] = (
        matrix[0] + rng.normal(0, 0.05, (200, dimensions)) * np.abs(matrix[0]).mean()
    )
    matrix[800:] = matrix[rng.integers(0, 5, 100)]
    labels = (rng.random(900) < 0.2).astype(int)
    embeddings_df = frame(
        spark, EMBEDDINGS_SCHEMA, *zip(range(900), matrix.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df,
        min_cosine,
        label_column="label",
        cell_rows=40,
        tile_rows=tile_rows,
    )
    assert rows(result_df) == brute_force_clusters(matrix, labels, min_cosine)


def test_embedding_duplicates_query_matches_brute_force(spark):
    records = sorted(read_table_rows("embeddings"), key=lambda row: row["vec_id"])
    matrix, labels = (
        np.array([row[name] for row in records]) for name in ("embedding", "label")
    )
    assert rows(
        queries.embedding_duplicates(spark, tables_dir())
    ) == brute_force_clusters(matrix, labels, 0.98)


def test_near_duplicate_cluster_gets_one_pivot():
    rng = np.random.default_rng(0)
    sample = np.vstack(
        [np.ones(32) + rng.normal(0, 0.05, (100, 32)), rng.normal(size=(20, 32))]
    )
    assert len(choose_pivots(sample, 64, radius=0.2)) == 21


def test_invalid_rows_are_unmatched_and_repeated_rows_are_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    unmatched = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    unmatched += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [1.0, 0.0, 0.0], 1),
    ]
    matched = [
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e298], 1),
        (3, [1e-300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        frame(spark, EMBEDDINGS_SCHEMA, *unmatched, *matched, (None, [1.0, 0.0], 1))
    )
    assert rows(find_near_duplicate_vectors(embeddings_df, label_column="label")) == [
        *((vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 3)),
        *sorted((vec_id, 0, vec_id, True) for vec_id, *_ in unmatched),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicate_vectors(frame(spark, EMBEDDINGS_SCHEMA))
    assert result_df.isEmpty() and result_df.columns == [
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ]
