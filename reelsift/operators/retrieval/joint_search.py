"""Joint retrieval: run several models in the same task and blend their candidate lists locally.

A user's candidate lists are about 20 times larger than the history and vectors they are computed from, so only
those inputs are shuffled. The first pass finds each model's score range, sorting only the few lists that could
extend it. The second pass generates all the lists and emits only the blended result.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
)

from reelsift.functions.arrays import is_top_k_in_range, top_k_indices, iter_rows
from reelsift.operators.retrieval.lists import USER_LISTS_SCHEMA, merge_adjacent
from reelsift.operators.retrieval.search import Scorer, ScorerFactory, SearchSpec
from reelsift.scaling.ordering import repartition_for_compute
from reelsift.session import run_concurrently, shard_count
from reelsift.storage.scratch import broadcast_table

_Members = Sequence[tuple[ScorerFactory, Broadcast]]


def fits_in_one_task(searches: Sequence[SearchSpec]) -> bool:
    """Return whether the combined movie-side tables are small enough to broadcast."""
    spark = searches[0].movie_side.sparkSession
    row_counts = run_concurrently(
        spark, *(search.movie_side.count for search in searches)
    )
    return (
        shard_count(
            spark,
            sum(
                row_count * search.row_bytes
                for row_count, search in zip(row_counts, searches)
            ),
        )
        == 1
    )


def blend_searches(
    searches: Sequence[SearchSpec],
    weights: Sequence[float],
    audience: DataFrame,
    count: int,
) -> DataFrame:
    """Run the searches jointly, with the same result as calling ``blend`` on their candidate lists.

    The searches must satisfy ``fits_in_one_task`` and the weights must be positive.
    """
    members = [
        (search.make_scorer, broadcast_table(search.movie_side)) for search in searches
    ]
    users = _join_user_vectors(searches, audience)

    ranges = users.mapInArrow(
        partial(_compute_score_ranges, members, count),
        "source_no bigint, low double, high double",
    )
    weight = get(lit(list(map(float, weights))), col("source_no").cast("int"))
    ranges = ranges.groupBy("source_no").agg(
        array(F.min("low"), F.max("high"), weight).alias("scale")
    )
    # A scalar subquery lets both passes reuse one shuffle. Sorting makes the summation order deterministic.
    scales = ranges.agg(sort_array(collect_list(struct("scale", "source_no")))).scalar()
    return users.withColumn("scales", scales).mapInArrow(
        lambda batches: merge_adjacent(
            _iter_lists_by_user(members, count, batches), count
        ),
        f"{USER_LISTS_SCHEMA}, list_counts array<int>",
    )


def _join_user_vectors(
    searches: Sequence[SearchSpec], audience: DataFrame
) -> DataFrame:
    """Join each model's user vectors to the audience as ``vectors_<source_no>`` and sort each partition by user."""
    extra_columns = sorted({name for search in searches for name in search.reads})
    users = repartition_for_compute(
        audience.select("user_id", "movie_ids", *extra_columns), "user_id"
    )
    for source_no, search in enumerate(searches):
        if search.vectors is not None:
            name = f"vectors_{source_no}"
            user_vectors = (
                repartition_for_compute(search.vectors, "user_id")
                .groupBy("user_id")
                .agg(collect_list("factors").alias(name))
            )
            users = users.join(
                user_vectors.hint("merge"), "user_id", "left"
            ).withColumn(name, coalesce(name, array()))
    return users.sortWithinPartitions("user_id")


def _build_scorers(members: _Members) -> dict[int, Scorer]:
    return {
        source_no: make_scorer(movies.value)
        for source_no, (make_scorer, movies) in enumerate(members)
        if len(movies.value)
    }


def _iter_candidates(
    source_no: int, scorer: Scorer, users: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield ``((user id, seen ids), (candidate ids, scores))`` for each user the model can score."""
    if (name := f"vectors_{source_no}") in users.column_names:
        user_indices = np.repeat(
            np.arange(len(users)), users[name].value_lengths().to_numpy()
        )
        users = users.take(user_indices).append_column("factors", users[name].flatten())
    return zip(iter_rows([users], "user_id", "movie_ids"), scorer(users))


def _compute_score_ranges(
    members: _Members, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scorers = _build_scorers(members)
    lows = dict.fromkeys(scorers, np.inf)
    highs = dict.fromkeys(scorers, -np.inf)
    for users in batches:
        for source_no, scorer in scorers.items():
            for (_, seen_ids), (ids, scores) in _iter_candidates(
                source_no, scorer, users
            ):
                if not is_top_k_in_range(
                    scores, count + len(seen_ids), lows[source_no], highs[source_no]
                ):
                    top_scores = scores[top_k_indices(ids, scores, count, seen_ids)]
                    lows[source_no], highs[source_no] = top_scores.min(
                        initial=lows[source_no]
                    ), top_scores.max(initial=highs[source_no])
    for source_no in scorers:
        if lows[source_no] <= highs[source_no]:
            yield pa.record_batch(
                {
                    "source_no": [source_no],
                    "low": [lows[source_no]],
                    "high": [highs[source_no]],
                }
            )


def _iter_lists_by_user(
    members: _Members, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    scorers = _build_scorers(members)

    def iter_source_lists(
        users: pa.RecordBatch, source_no: int, scale: np.ndarray
    ) -> Iterator[tuple]:
        for (user_id, seen_ids), (ids, scores) in _iter_candidates(
            source_no, scorers[source_no], users
        ):
            top_indices = top_k_indices(ids, scores, count, seen_ids)
            yield user_id, ids[top_indices], scores[top_indices], scale

    for users in filter(len, batches):
        source_lists = (
            iter_source_lists(users, source["source_no"], np.array(source["scale"]))
            for source in users["scales"][0].as_py()
        )
        yield from heapq.merge(*source_lists, key=itemgetter(0))
