"""Item-item nearest neighbors by cosine similarity of users' mean ratings.

The similarity matrix is the product of the normalized rating matrix and its transpose. A self-join
would emit every pair of movies in every history. Instead, each task accumulates dot products in memory
for one band of movies and one slice of users. This mitigates skew: a popular movie is spread across all
slices, and a very long history across all bands.

``dense`` implements this for catalogs that pass a size check, and ``sparse`` for catalogs of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelsift.operators.interactions import explode_histories
from reelsift.operators.neighbors import dense, sparse
from reelsift.operators.neighbors.raters import downsample_histories
from reelsift.operators.retrieval.lists import explode_lists
from reelsift.scaling.joins import join_lookup
from reelsift.schema import SEED, require_positive
from reelsift.storage.scratch import materialize

_MEAN_RATING = "rating_sum / rating_count"


def find_nearest_neighbors(
    histories: DataFrame, count: int, of: DataFrame | None = None
) -> DataFrame:
    """Find exact top ``count`` neighbors from materialized histories, for all movies or the distinct ones in ``of``."""
    return _compute_neighbors(histories, _compute_movie_norms(histories), count, of)


def find_approximate_neighbors(
    histories: DataFrame, count: int, tolerance: float = 0.02, seed: int = SEED
) -> DataFrame:
    """Find approximate neighbors by sampling raters, which bounds the cost per movie.

    The estimates are unbiased, and ``tolerance`` is three standard errors in the worst case. At 0.02, sampling
    starts at about 22,500 raters; similarities between movies with fewer raters are exact.
    """
    require_positive(tolerance=tolerance)
    movie_norms = materialize(_compute_movie_norms(histories))
    sampled_histories = materialize(
        downsample_histories(histories, movie_norms, tolerance / 3, seed)
    )
    return _compute_neighbors(sampled_histories, movie_norms, count, None)


def _compute_neighbors(
    histories: DataFrame, movie_norms: DataFrame, count: int, of: DataFrame | None
) -> DataFrame:
    require_positive(count=count)
    if of is None:
        movie_norms = movie_norms.withColumn("wanted", lit(True))
    else:
        query_movies = of.select("movie_id", lit(True).alias("wanted"))
        movie_norms = movie_norms.join(query_movies, "movie_id", "left").fillna(
            {"wanted": False}
        )

    # Collect one row beyond the limit to check whether the catalog fits the dense implementation.
    max_dense_size = dense.max_catalog_size(histories.sparkSession)
    catalog = movie_norms.limit(max_dense_size + 1).toArrow()
    if len(catalog) <= max_dense_size:
        return _as_edges(dense.top_k_cosines(histories, catalog, count))
    cells = _normalize_cells(histories, movie_norms).withColumn(
        "lead", expr("if(wanted, weight, 0)")
    )
    return _as_edges(sparse.top_k_dot_products(histories, cells, count))


def _compute_movie_norms(histories: DataFrame) -> DataFrame:
    l2_norm = expr(f"sqrt(sum(pow({_MEAN_RATING}, 2))) AS length")
    return (
        explode_histories(histories)
        .groupBy("movie_id")
        .agg(l2_norm)
        .filter("length > 0")
    )


def _normalize_cells(histories: DataFrame, movie_norms: DataFrame) -> DataFrame:
    """Return the rating matrix cells with ``weight``: the mean rating, L2-normalized per movie."""
    cells = join_lookup(explode_histories(histories), movie_norms, "movie_id")
    return cells.withColumn("weight", expr(f"{_MEAN_RATING} / length"))


def _as_edges(neighbor_lists: DataFrame) -> DataFrame:
    edges = (
        explode_lists(neighbor_lists)
        .filter("score > 0")
        .select("source_id", "rank_no", "movie_id", "score")
    )
    return edges.toDF("movie_id", "rank_no", "neighbor_id", "similarity")
