"""Weighted sampling of the rating matrix (Zadeh and Carlsson, "DIMSUM", 2013).

Cosine similarity is a dot product of weights, each a rating divided by its movie's L2 norm. The more raters a
movie has, the smaller its weights. Small weights are sampled and rescaled by their inverse sampling probability,
so the estimates stay unbiased while the number of products stops growing with the number of users.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, size, struct

from reelsift.functions.arrays import slice_by_size, flatten_list_column
from reelsift.functions.hashing import seeded_uniform_array
from reelsift.operators.interactions import explode_histories
from reelsift.scaling.joins import join_lookup
from reelsift.scaling.sizes import fits_broadcast

_ARRAY_COLUMNS = ("movie_ids", "rating_counts", "rating_sums")


def downsample_histories(
    histories: DataFrame, movie_norms: DataFrame, deviation: float, seed: int
) -> DataFrame:
    """Sample history entries so that no cosine estimate has a standard error above ``deviation``.

    ``movie_norms`` is a materialized table with each movie's norm in ``length``. It is broadcast if small enough,
    which avoids a shuffle, and joined to the histories otherwise. Both paths produce the same sample.
    """
    users = histories.select("user_id", *_ARRAY_COLUMNS)
    norms_bc = (
        users.sparkSession.sparkContext.broadcast(movie_norms.toArrow())
        if fits_broadcast(movie_norms)
        else None
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if norms_bc:
            norm_lookup = pd.Series(
                norms_bc.value["length"].to_numpy(),
                norms_bc.value["movie_id"].to_numpy(),
            )
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in slice_by_size(batch["movie_ids"].value_lengths().to_numpy())
            ):
                norms = (
                    norm_lookup.reindex(
                        flatten_list_column(chunk["movie_ids"])[0]
                    ).to_numpy()
                    if norms_bc
                    else flatten_list_column(chunk["lengths"])[0]
                )
                yield _downsample_batch(chunk, norms, deviation, seed)

    sampled = (users if norms_bc else _with_norms(users, movie_norms)).mapInArrow(
        sample_partition, users.schema.toNullable()
    )
    return sampled.where(size("movie_ids") > 1)


def _with_norms(users: DataFrame, movie_norms: DataFrame) -> DataFrame:
    columns = ("movie_id", "rating_count", "rating_sum", "length")
    entries = join_lookup(
        explode_histories(users), movie_norms, "movie_id"
    ).repartition("user_id")
    grouped = entries.groupBy("user_id").agg(
        collect_list(struct(*columns)).alias("cells")
    )
    return grouped.selectExpr(
        "user_id", *(f"cells.{name} AS {name}s" for name in columns)
    )


def _downsample_batch(
    batch: pa.RecordBatch, norms: np.ndarray, deviation: float, seed: int
) -> pa.RecordBatch:
    """Sample one batch. ``norms`` aligns with its flattened entries; movies with a missing (NaN) norm are dropped."""
    (movie_ids, offsets), (counts, _), (sums, _) = (
        flatten_list_column(batch[name]) for name in _ARRAY_COLUMNS
    )
    sample_probs = np.minimum(np.abs(sums / counts / norms) / deviation, 1)
    user_ids = np.repeat(batch["user_id"].to_numpy(), np.diff(offsets))
    sampled_idx = np.flatnonzero(
        seeded_uniform_array(seed, "rater", user_ids, movie_ids) < sample_probs
    )
    sampled_offsets = pa.array(np.searchsorted(sampled_idx, offsets), pa.int32())
    arrays = (
        movie_ids[sampled_idx],
        counts[sampled_idx],
        sums[sampled_idx] / sample_probs[sampled_idx],
    )
    list_columns = (
        pa.ListArray.from_arrays(sampled_offsets, values) for values in arrays
    )
    return pa.record_batch(
        [batch["user_id"], *list_columns], ["user_id", *_ARRAY_COLUMNS]
    )
