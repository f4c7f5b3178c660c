"""Compute the nine ranking features, using statistics from the training ratings only."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    log1p,
    map_from_entries,
    nullifzero,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelsift.functions.scores import safe_divide
from reelsift.operators.retrieval.lists import explode_lists
from reelsift.scaling.joins import join_lookup, join_wide, prefilter_by_keys
from reelsift.scaling.sizes import fits_broadcast, ensure_size_stats
from reelsift.schema import USER_MOVIE_KEY
from reelsift.session import task_count
from reelsift.storage.models import TableModel

# Ranker input features, in the column order used by models and training tables.
USER_FEATURES = ("user_rating_count", "user_avg_rating")
MOVIE_FEATURES = ("item_rating_count", "item_avg_rating", "item_popularity_score")
GENRE_FEATURES = (
    "user_item_genre_overlap",
    "user_item_genre_jaccard",
    "user_item_genre_affinity",
)
FEATURES = ("candidate_score", *USER_FEATURES, *MOVIE_FEATURES, *GENRE_FEATURES)

# Number of genres per movie looked up in generated code. Higher-order functions are interpreted and
# several times slower, so they only handle the remaining genres of the few movies that have more.
_INLINE_GENRES = 4


def build_genre_sets(movies: DataFrame) -> DataFrame:
    """Return the sorted, distinct genres of each movie in the cleaned catalog."""
    return movies.select(
        "movie_id", sort_array(array_distinct("genre_list")).alias("genre_set")
    )


def explode_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie."""
    with_genres = join_lookup(df, build_genre_sets(movies), "movie_id")
    return with_genres.withColumn("genre", explode("genre_set")).drop("genre_set")


def compute_genre_affinities(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating per user and genre."""
    with_genres = _join_genres_and_partition_by_user(ratings, movies)
    return (
        with_genres.withColumn("genre", explode("genre_set"))
        .groupBy("user_id", "genre")
        .agg(count("*").alias("rating_count"), avg("rating").alias("affinity"))
    )


def build_user_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean rating and ``affinities``, a map from genre to mean rating."""
    # A null genre represents all of a user's ratings, so one aggregation yields per-genre and overall stats.
    rollup_genres = array_append(
        coalesce("genre_set", array()), lit(None).cast("string")
    )
    with_genres = _join_genres_and_partition_by_user(ratings, movies)
    genre_stats = (
        with_genres.withColumn("genre", explode(rollup_genres))
        .groupBy("user_id", "genre")
        .agg(count("*").alias("count"), avg("rating").alias("mean"))
    )
    is_total = isnull("genre")
    genre_means = collect_list(when(~is_total, struct("genre", "mean")))
    return genre_stats.groupBy("user_id").agg(
        F.max(when(is_total, col("count"))).alias("user_rating_count"),
        F.max(when(is_total, col("mean"))).alias("user_avg_rating"),
        map_from_entries(genre_means).alias("affinities"),
    )


def build_movie_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, mean rating, popularity and genres for every movie in the catalog or ratings."""
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("count"), avg("rating").alias("item_avg_rating")
    )
    rating_count = zeroifnull("count")
    return (
        build_genre_sets(movies)
        .join(movie_stats, "movie_id", "full")
        .select(
            "movie_id",
            rating_count.alias("item_rating_count"),
            "item_avg_rating",
            log1p(rating_count).alias("item_popularity_score"),
            coalesce("genre_set", array()).alias("genre_set"),
        )
    )


def compute_global_stats(ratings: DataFrame) -> DataFrame:
    """Compute one row of global statistics, used as fallbacks for cold-start users and movies."""
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("count"), F.sum("rating").alias("sum")
    )
    return movie_stats.agg(
        zeroifnull(F.sum("count")).alias("train_rows"),
        count("*").alias("movie_count"),
        (F.sum("sum") / F.sum("count")).alias("mean_rating"),
        avg("count").alias("mean_movie_count"),
    )


@dataclass(frozen=True)
class FeatureModel(TableModel):
    """User and movie profiles, with ``overall`` statistics as fallbacks for missing profiles."""

    users: DataFrame
    movies: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, movies: DataFrame) -> "FeatureModel":
        """Build the model lazily from the training ratings and the cleaned catalog."""
        return cls(
            build_user_profiles(train, movies),
            build_movie_profiles(train, movies),
            compute_global_stats(train),
        )

    def for_users(self, users: DataFrame) -> "FeatureModel":
        """Prefilter the model to serve a small set of distinct users without shuffling every profile."""
        return replace(
            self, users=prefilter_by_keys(self.users, users.select("user_id"))
        )

    def transform(self, candidates: DataFrame) -> DataFrame:
        """Replace each candidate's ``score`` with the nine features, preserving all other columns."""
        # Order the joins to avoid shuffling a wide user profile, or a broadcastable movie profile, per candidate.
        movies = ensure_size_stats(self.movies)
        if fits_broadcast(movies):
            joined = join_lookup(candidates, self.users, "user_id", "left")
            joined = joined.join(broadcast(movies), "movie_id", "left")
        else:
            joined = join_lookup(candidates, movies, "movie_id", "left")
            joined = join_lookup(joined, self.users, "user_id", "left")
        return self._features(
            joined, [name for name in candidates.columns if name != "score"]
        )

    def transform_lists(
        self, lists: DataFrame, in_user_ranges: bool = False
    ) -> DataFrame:
        """Return the user-movie key and the nine features for every entry in the candidate lists.

        User profiles are joined, and rows are range-partitioned by user if ``in_user_ranges`` is set,
        before the lists are exploded. This avoids shuffling individual candidates.
        """
        lists = lists.select("user_id", "movie_ids", "scores")
        if not fits_broadcast(self.movies):
            return self.transform(explode_lists(lists).drop("rank_no"))
        enriched = join_wide(lists, self.users, "user_id", "left", fits_broadcast)
        if in_user_ranges:
            enriched = enriched.repartitionByRange(
                task_count(lists.sparkSession), "user_id"
            )
        return self._features(
            explode_lists(enriched).join(broadcast(self.movies), "movie_id", "left"),
            USER_MOVIE_KEY,
        )

    @cached_property
    def _fallbacks(self) -> Row:
        return self.overall.first()

    def _features(self, joined: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        mean_rating = lit(self._fallbacks.mean_rating)
        mean_count = lit(self._fallbacks.mean_movie_count)
        feature_cols = {
            "candidate_score": col("score"),
            "user_rating_count": zeroifnull("user_rating_count"),
            "user_avg_rating": coalesce("user_avg_rating", mean_rating),
            "item_rating_count": coalesce(nullifzero("item_rating_count"), mean_count),
            "item_avg_rating": coalesce("item_avg_rating", mean_rating),
            "item_popularity_score": zeroifnull("item_popularity_score"),
            "user_item_genre_overlap": safe_divide("shared", "of_movie"),
            "user_item_genre_jaccard": safe_divide(
                "shared", expr("of_movie + of_user - shared")
            ),
            "user_item_genre_affinity": coalesce(
                try_divide("affinity_sum", "shared"), mean_rating
            ),
        }
        with_features = _with_genre_overlap(joined).withColumns(feature_cols)
        return with_features.select(
            *passthrough_cols, *(expr(f"double({name}) AS {name}") for name in FEATURES)
        )


def summarize_features(examples: DataFrame) -> DataFrame:
    """Compute summary statistics per feature and label, to help detect label leakage and constant features."""
    summaries = (
        struct(
            lit(name).alias("feature"),
            col("label"),
            count("*").alias("row_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            avg(name).alias("mean_value"),
            stddev_pop(name).alias("std_value"),
        )
        for name in FEATURES
    )
    return (
        examples.groupBy("label")
        .agg(array(*summaries).alias("rows"))
        .select(inline("rows"))
    )


def _join_genres_and_partition_by_user(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Join each rating to its movie's ``genre_set`` and partition the result by user.

    Each task then holds partial genre aggregates for its own users only, rather than for nearly all users.
    Rebalancing splits skewed partitions, such as those holding the ratings of a shared account.
    """

    def rebalance_by_user(df: DataFrame) -> DataFrame:
        # Rebalance on a hash, as Spark won't split skewed partitions when the partition key is the next grouping key.
        return (
            df.withColumn("lot", xxhash64("user_id"))
            .hint("rebalance", "lot")
            .drop("lot")
        )

    ratings = ratings.select(*USER_MOVIE_KEY, "rating")
    genres = ensure_size_stats(build_genre_sets(movies))
    if fits_broadcast(genres):
        return rebalance_by_user(ratings).join(broadcast(genres), "movie_id", "left")
    return rebalance_by_user(join_lookup(ratings, genres, "movie_id", "left"))


def _with_genre_overlap(joined: DataFrame) -> DataFrame:
    """Add the genre counts ``of_movie``, ``of_user`` and ``shared``, and ``affinity_sum`` over shared genres."""
    inline_lookups = {
        f"affinity_{i}": f"affinities[get(genre_set, {i})]"
        for i in range(_INLINE_GENRES)
    }
    overflow_expr = f"transform(slice(genre_set, {_INLINE_GENRES + 1}, size(genre_set)), name -> affinities[name])"
    with_affinities = joined.selectExpr(
        "*",
        *(f"{lookup} AS {name}" for name, lookup in inline_lookups.items()),
        f"if(size(genre_set) > {_INLINE_GENRES}, array_compact({overflow_expr}), NULL) AS further",
    )
    inline_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in inline_lookups
    )
    inline_sum_expr = " + ".join(f"nvl({name}, 0)" for name in inline_lookups)
    return with_affinities.selectExpr(
        "*",
        "greatest(size(genre_set), 0) AS of_movie",
        "greatest(size(affinities), 0) AS of_user",
        f"{inline_count_expr} + greatest(size(further), 0) AS shared",
        f"{inline_sum_expr} + nvl(aggregate(further, 0D, (total, one) -> total + one), 0) AS affinity_sum",
    )
