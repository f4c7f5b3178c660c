"""Find near-duplicate embeddings with an exact range join over Voronoi cells.

For unit vectors, cosine similarity of at least ``t`` means a distance of at most ``r = sqrt(2 - 2t)``. Each vector
is assigned a primary cell by its nearest pivot. The segment between vectors in two cells crosses the cell boundary,
so if they are within ``r`` of each other, one of them is within ``r / 2`` of that boundary. Replicating such
vectors to the adjacent cell lets each cell be joined independently without missing a match.

By the triangle inequality, vectors within ``r / 2`` of their pivot (the cell's core) all match each other. Their
matches are counted without pairwise comparison, which avoids quadratic cost on large near-duplicate clusters.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    when,
    xxhash64,
)

from reelsift.functions.arrays import as_matrix, flatten_list_column
from reelsift.functions.hashing import hash_bucket
from reelsift.llm.batches import as_numpy
from reelsift.llm.components import UnionFind, connected_components
from reelsift.llm.vectors import (
    by_length,
    normalize_rows,
    is_valid_vector,
    sample_vectors,
)
from reelsift.scaling.joins import join_lookup
from reelsift.schema import SEED, require_positive
from reelsift.session import task_count
from reelsift.storage.scratch import materialize

_VECTOR_SPACE_KEY = ["label", "length"]
_CELL_KEY = [*_VECTOR_SPACE_KEY, "cell"]
_DEDUP_KEY = ["key_a", "key_b"]
# Floating-point margin: rounding may cause an extra comparison, but never a missed match.
_TOLERANCE = 1e-6
_PRODUCTS_PER_BATCH = 1 << 19


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    cell_rows: int = 1024,
    max_pivots: int = 4096,
    tile_rows: int = 8192,
    seed: int = SEED,
) -> DataFrame:
    """Group near-duplicate vectors and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if their cosine similarity is at least ``min_cosine`` and, given a ``label_column``, their
    labels are equal and not null. ``n_links`` counts a row's matches. ``component_id`` is the smallest id in
    its connected component, and the row with that id is kept.

    Each label gets about one pivot per ``cell_rows`` rows, chosen from a sample of ``max_pivots``. Cells larger
    than ``tile_rows`` are split into tiles. These three settings and the seed affect performance, not results.

    Vectors that are null, zero or contain null or non-finite elements never match, nor do vectors of different
    lengths. A row with a null id has no matches, has a null component and is kept. Duplicate rows count as
    ordinary matches and all appear in the result. Empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must lie between -1 and 1, not {min_cosine}")
    require_positive(cell_rows=cell_rows, max_pivots=max_pivots, tile_rows=tile_rows)
    label = col(label_column) if label_column else lit(0)
    vector = col(vector_column)
    df = vectors.select(col(id_column).cast("long"), label, size(vector), vector)
    df = df.toDF("id", *_VECTOR_SPACE_KEY, "vector")
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & is_valid_vector(col("vector"))
    )

    radius = math.sqrt(2 - 2 * min_cosine)
    points = materialize(
        _assign_cells(df.filter(is_valid), radius, cell_rows, max_pivots, seed)
    )
    matches = materialize(
        _join_tiles(points, min_cosine, tile_rows).unionByName(
            _count_core_links(points)
        )
    )
    duplicates = (
        points.join(
            matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .filter("copies > 1 OR links > 0")
        .join(connected_components(matches.select("node", "root")), "node", "left")
        .selectExpr(
            *_DEDUP_KEY,
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(root, node) AS root",
        )
    )
    keyed = df.select("id", *_dedup_key(is_valid))
    component = coalesce("root", "id")
    return join_lookup(keyed, duplicates, _DEDUP_KEY, "left").select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def choose_pivots(sample: np.ndarray, count: int, radius: float) -> np.ndarray:
    """Choose up to ``count`` well-separated pivots, each the centroid of nearby sampled vectors.

    This gives a near-duplicate cluster one central pivot instead of splitting it across many cells.
    """
    unit_vectors, _ = normalize_rows(sample)
    pivots = []
    while len(unit_vectors) and len(pivots) < count:
        distances = np.linalg.norm(unit_vectors - unit_vectors[0], axis=1)
        pivots.append(unit_vectors[distances <= radius].mean(axis=0))
        unit_vectors = unit_vectors[distances > 2 * radius]
    return np.array(pivots)


def _dedup_key(is_valid: Column) -> list[Column]:
    """Return a 128-bit hash of the validity flag, label and vector as two 64-bit columns."""
    return [
        xxhash64(lit(name), is_valid, "label", "vector").alias(name)
        for name in _DEDUP_KEY
    ]


def _assign_cells(
    df: DataFrame, radius: float, cell_rows: int, max_pivots: int, seed: int
) -> DataFrame:
    """Deduplicate rows into points with a primary cell (``home``), replica cells (``visits``) and a ``core`` flag."""
    # Round up to a power of two so that a batch with many labels needs only a few matrix multiplications.
    target_cells = F.pow(2, ceil(log2(greatest(F.count("*") / cell_rows, lit(2)))))
    cell_counts = materialize(
        df.groupBy(_VECTOR_SPACE_KEY).agg(
            least(target_cells, lit(max_pivots)).cast("int").alias("cells")
        )
    )
    max_cells = cell_counts.agg(F.max("cells")).first()[0]
    sample = by_length(sample_vectors(df, max_pivots, seed))
    pivots_by_length = {
        matrix.shape[1]: choose_pivots(matrix, max_cells, radius)
        for _, matrix in sample
    }
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots_by_length)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for num_cells in batch["cells"].unique().to_pylist():
                step = max(1, _PRODUCTS_PER_BATCH // num_cells)
                for group, matrix in by_length(
                    batch.filter(pc.equal(batch["cells"], num_cells))
                ):
                    # Vector lengths missing from the sample fall back to a single cell.
                    pivots = broadcast_pivots.value.get(
                        matrix.shape[1], np.zeros_like(matrix[:1])
                    )[:num_cells]
                    for start in range(0, len(group), step):
                        assignments = _places(
                            normalize_rows(matrix[start : start + step])[0],
                            pivots,
                            radius,
                        )
                        names = [*group.column_names, "home", "core", "visits"]
                        yield pa.record_batch(
                            [*group.slice(start, step).columns, *assignments], names
                        )

    distinct = df.groupBy(*_VECTOR_SPACE_KEY, "vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    distinct = join_lookup(distinct, cell_counts, _VECTOR_SPACE_KEY)
    schema = f"{distinct.schema.toNullable().toDDL()}, home bigint, core boolean, visits array<bigint>"
    point_id = monotonically_increasing_id().alias("point")
    return distinct.mapInArrow(assign_batches, schema).select(
        "*", point_id, *_dedup_key(lit(True))
    )


def _places(unit_vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple:
    def squared_distances(points: np.ndarray) -> np.ndarray:
        return np.maximum(
            (points**2).sum(axis=1)[:, None]
            + (pivots**2).sum(axis=1)
            - 2 * points @ pivots.T,
            0,
        )

    sq_dists = squared_distances(unit_vectors)
    primary_cells = sq_dists.argmin(axis=1)
    min_sq_dists = sq_dists.min(axis=1)
    # The distance to the boundary with another cell is (sq_dists - min_sq_dists) / (2 * distance between the pivots).
    replica_mask = (
        sq_dists - min_sq_dists[:, None]
        <= radius * np.sqrt(squared_distances(pivots[primary_cells])) + _TOLERANCE
    )
    replica_mask[np.arange(len(unit_vectors)), primary_cells] = False
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(replica_mask.sum(axis=1))]), pa.int32()
    )
    in_core = np.sqrt(min_sq_dists) <= radius / 2 - _TOLERANCE
    return (
        primary_cells,
        in_core,
        pa.ListArray.from_arrays(offsets, np.nonzero(replica_mask)[1]),
    )


def _count_core_links(points: DataFrame) -> DataFrame:
    """Count the matches within each cell's core from its size, without comparing vectors."""
    members = points.filter("core").select(
        *_VECTOR_SPACE_KEY, "home", "point", "node", "copies"
    )
    aggregates = [
        F.sum("copies").alias("total"),
        F.min("node").alias("root"),
        F.count("*").alias("points"),
    ]
    cores = (
        members.groupBy(*_VECTOR_SPACE_KEY, "home")
        .agg(*aggregates)
        .filter("points > 1")
    )
    joined = join_lookup(members, cores, [*_VECTOR_SPACE_KEY, "home"])
    return joined.selectExpr("point", "total - copies AS links", "node", "root")


def _join_tiles(points: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Compare each cell's primary points (``left``) with its replicas and non-core primary points (``right``)."""
    members = points.withColumn("cell", explode(array_append("visits", col("home"))))
    members = members.withColumns(
        {"left": expr("cell = home"), "right": expr("cell != home OR NOT core")}
    )
    block_counts = (
        ceil(count_if(side) / tile_rows).alias(f"{side}_blocks")
        for side in ("left", "right")
    )
    skewed_cells = (
        members.groupBy(_CELL_KEY)
        .agg(*block_counts)
        .filter("left_blocks > 1 OR right_blocks > 1")
    )

    height, width = (greatest(f"{side}_blocks", lit(1)) for side in ("left", "right"))
    row = hash_bucket("point", height)
    column = hash_bucket("point", width)
    tile = col("tile")
    row_tiles = when(
        col("left"), sequence(row * width, row * width + width - 1)
    ).otherwise(array())
    col_tiles = when(
        col("right"), sequence(column, height * width - 1, width)
    ).otherwise(array())
    tiled = join_lookup(members, skewed_cells, _CELL_KEY, "left").withColumn(
        "tile", explode(array_union(row_tiles, col_tiles))
    )
    tiled = tiled.select(
        *_CELL_KEY,
        *("tile", "point", "node", "copies", "home", "core", "vector"),
        when(col("left"), col("visits")).alias("visits"),
        (col("left") & (floor(tile / width) == row)).alias("left"),
        (col("right") & (tile % width == column)).alias("right"),
    )
    tiles = tiled.repartition(
        task_count(points.sparkSession), *_CELL_KEY, "tile"
    ).groupBy(*_CELL_KEY, "tile")

    def join(rows: pa.Table) -> pa.Table:
        return _join_tile(rows, min_cosine)

    return tiles.applyInArrow(
        join, "point bigint, links bigint, node bigint, root bigint"
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the number of matching rows and the local component root for each matched point in the tile."""
    names = ("point", "node", "copies", "home", "core", "left", "right")
    points, nodes, copies, primary_cells, in_core, is_left, is_right = as_numpy(
        *tile.select(names).columns
    )
    unit_vectors, _ = normalize_rows(as_matrix(tile["vector"]).astype(np.float64))
    replica_cells, offsets = flatten_list_column(tile["visits"])
    replica_keys = (
        np.repeat(np.arange(len(tile)), np.diff(offsets)) << 32 | replica_cells
    )
    cell = tile["cell"][0].as_py()
    left_indices = np.flatnonzero(is_left)
    right_indices = np.flatnonzero(is_right)

    match_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    right_vectors = unit_vectors[right_indices].T
    step = max(1, _PRODUCTS_PER_BATCH // max(1, len(right_indices)))
    for start in range(0, len(left_indices), step):
        chunk = left_indices[start : start + step]
        a, b = np.divmod(
            np.flatnonzero(unit_vectors[chunk] @ right_vectors >= min_cosine),
            max(1, len(right_indices)),
        )
        a, b = chunk[a], right_indices[b]
        # Count each pair once: two primary points may be paired in both orders, and points replicated
        # to each other's cells are paired in both cells.
        is_canonical_order = in_core[a] | (points[a] < points[b])
        is_canonical_cell = (cell < primary_cells[b]) | ~np.isin(
            a << 32 | primary_cells[b], replica_keys
        )
        keep_mask = np.where(
            primary_cells[b] == cell, is_canonical_order, is_canonical_cell
        )
        a, b = a[keep_mask], b[keep_mask]
        np.add.at(match_counts, a, copies[b])
        np.add.at(match_counts, b, copies[a])
        union_find.link(a, b)
    result = pa.table(
        {
            "point": points,
            "links": match_counts,
            "node": nodes,
            "root": union_find.lowest(nodes),
        }
    )
    return result.filter(match_counts > 0)
