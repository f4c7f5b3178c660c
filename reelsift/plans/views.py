"""Materialized views maintained incrementally from changes to a rating ledger.

Each view commits the last processed source version atomically with its rows. If a job is
interrupted, the next ``catch_up`` still applies each change exactly once. Batch and streaming jobs
use the same views.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    greatest,
    isnull,
    lit,
    map_filter,
    map_zip_with,
    struct,
    try_divide,
    zeroifnull,
)

from reelsift.functions.scores import meets_threshold, ranking_order, popularity
from reelsift.functions.time import day_start, week_start
from reelsift.operators.features import explode_genres
from reelsift.operators.interactions import (
    distinct_users,
    explode_histories,
    distinct_rated_movies,
    build_user_histories,
)
from reelsift.operators.neighbors import find_nearest_neighbors
from reelsift.operators.profiling import explode_entities
from reelsift.scaling.joins import join_lookup, prefilter_by_keys
from reelsift.scaling.ordering import top_k_per_group, repeat_for_each_value
from reelsift.scaling.sizes import ensure_size_stats
from reelsift.schema import MIN_LIKED_RATING, USER_MOVIE_KEY
from reelsift.sources.tables import StoredTable
from reelsift.storage.scratch import scratch_scope

_RATING_TOTALS_SCHEMA = (
    "rating_count bigint, bands map<int, struct<count: bigint, sum: double>>"
)
# Ratings are summed in bands of this many binary orders of magnitude. Typical ratings all fall in band 0.
_BAND_BITS = 16


class MaterializedView(StoredTable, ABC):
    """A table derived incrementally from a source table. Subclasses implement ``revised``."""

    def catch_up(self, source: StoredTable) -> None:
        """Apply the changes added to ``source`` since the last refresh."""
        processed_version = self.position or 0
        source_version = source.log.version
        if processed_version < source_version:
            with scratch_scope():
                self.add(
                    self.revised(source.added_since(processed_version)), source_version
                )

    @abstractmethod
    def revised(self, changes: DataFrame) -> DataFrame:
        """Return the rows to upsert for the keys affected by ``changes``."""

    def _new_totals(self, df: DataFrame, **measures: Column) -> DataFrame:
        """Sum ``measures`` for each key in ``df`` and add the stored totals."""
        deltas = df.groupBy(self.key).agg(
            *(F.sum(column).alias(name) for name, column in measures.items())
        )
        total_exprs = (
            f"{name} + zeroifnull(stored_{name}) AS {name}" for name in measures
        )
        return self.with_stored(deltas, *measures).selectExpr(*self.key, *total_exprs)

    def _new_rating_totals(self, changes: DataFrame) -> DataFrame:
        """Add each new rating to its key's totals and retract the rating it replaces.

        In a single floating-point sum, an extreme rating would absorb the others, and retracting it would lose
        them. ``bands`` therefore tracks a count and sum per magnitude range. Empty bands are dropped.
        """
        signed = changes.selectExpr(
            *self.key, "stack(2, rating, 1, previous_rating, -1) AS (value, sign)"
        )
        band = expr(f"int(rint(zeroifnull(log2(abs(value))) / {_BAND_BITS})) AS band")
        delta = expr("struct(sum(sign) AS count, sum(sign * value) AS sum) AS step")
        deltas = signed.dropna(subset="value").groupBy(*self.key, band).agg(delta)
        deltas = deltas.groupBy(self.key).agg(
            expr("map_from_entries(collect_list(struct(band, step))) AS steps")
        )

        def merge_band_totals(_: Column, new: Column, old: Column) -> Column:
            return struct(
                *(
                    (zeroifnull(new[field]) + zeroifnull(old[field])).alias(field)
                    for field in ("count", "sum")
                )
            )

        bands = map_zip_with(
            "steps", coalesce("stored_bands", create_map()), merge_band_totals
        )
        totals = self.with_stored(deltas, "bands")
        totals = totals.select(
            *self.key,
            map_filter(bands, lambda _, total: total["count"] > 0).alias("bands"),
        )
        totals = totals.selectExpr(
            "*",
            "aggregate(map_values(bands).count, 0L, (a, b) -> a + b) AS rating_count",
        )
        mean = expr(
            "aggregate(map_values(bands).sum, 0D, (a, b) -> a + b) / rating_count"
        )
        return totals.withColumn("mean_rating", mean)


class EntityStats(MaterializedView):
    """Rating count and mean rating per user and per movie."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"kind string, entity_id bigint, {_RATING_TOTALS_SCHEMA}, mean_rating double"
        super().__init__(spark, path, schema, ["kind", "entity_id"])

    def revised(self, changes: DataFrame) -> DataFrame:
        return self._new_rating_totals(explode_entities(changes))


class PopularityScores(MaterializedView):
    """All-time popularity score per movie."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"movie_id bigint, {_RATING_TOTALS_SCHEMA}, mean_rating double, score double"
        super().__init__(spark, path, schema, ["movie_id"])

    def revised(self, changes: DataFrame) -> DataFrame:
        return _with_popularity(self._new_rating_totals(changes))


class WeeklyScores(MaterializedView):
    """Popularity score per movie and event-time week."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"week_start bigint, movie_id bigint, {_RATING_TOTALS_SCHEMA}, score double"
        )
        super().__init__(spark, path, schema, ["week_start", "movie_id"])

    def revised(self, changes: DataFrame) -> DataFrame:
        changes_with_week = changes.withColumn(
            "week_start", week_start(col("rated_at"))
        )
        return _with_popularity(self._new_rating_totals(changes_with_week))


class WeeklyCharts(MaterializedView):
    """Top ``k`` movies by popularity per week. Late-arriving ratings update their week, however old."""

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        schema = "week_start bigint, rank_no int, movie_id bigint, rating_count bigint, score double"
        super().__init__(spark, path, schema, ["week_start"])
        self.scores = WeeklyScores(spark, f"{path}/all_movies")
        self.k = k

    def catch_up(self, source: StoredTable) -> None:
        self.scores.catch_up(source)
        super().catch_up(self.scores)

    def revised(self, changes: DataFrame) -> DataFrame:
        weekly_scores = self.scores.lookup(changes.select("week_start").distinct())
        return top_k_per_group(
            weekly_scores, ["week_start"], ranking_order(rounded=True), self.k
        )


class GenreAffinities(MaterializedView):
    """Mean rating per user and genre, using genres from the cleaned ``movies`` catalog."""

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame):
        schema = (
            f"user_id bigint, genre string, {_RATING_TOTALS_SCHEMA}, affinity double"
        )
        super().__init__(spark, path, schema, ["user_id", "genre"])
        self.movies = movies

    def revised(self, changes: DataFrame) -> DataFrame:
        totals = self._new_rating_totals(explode_genres(changes, self.movies))
        return totals.withColumnRenamed("mean_rating", "affinity")


class Holdout(MaterializedView):
    """Each user's latest rating and count of earlier ratings."""

    def __init__(self, spark: SparkSession, path: str):
        rating_schema = "movie_id bigint, rated_at bigint, rating double, delivery_no int, row_no bigint"
        super().__init__(
            spark,
            path,
            f"user_id bigint, {rating_schema}, train_rows bigint",
            ["user_id"],
        )

    def eligible(self, min_train: int = 2) -> DataFrame:
        """Return the temporal test set for users with at least ``min_train`` training ratings."""
        return (
            self.read()
            .filter(col("train_rows") >= min_train)
            .drop("delivery_no", "row_no")
        )

    def revised(self, changes: DataFrame) -> DataFrame:
        order_cols = ("rated_at", "movie_id", "delivery_no", "row_no", "rating")
        users = changes.groupBy("user_id").agg(
            F.max(struct(*order_cols)).alias("latest"),
            count_if(isnull("previous_rating")).alias("new"),
        )
        stored_latest = struct(
            *(col(f"stored_{name}").alias(name) for name in order_cols)
        )
        train_rows = coalesce("stored_train_rows", lit(-1)) + col("new")
        users = self.with_stored(users, *order_cols, "train_rows")
        users = users.withColumns(
            {"latest": greatest("latest", stored_latest), "train_rows": train_rows}
        )
        return users.select("user_id", "latest.*", "train_rows")


class DailyHits(MaterializedView):
    """Counts of liked events and of those matching a recommendation, per retriever and UTC day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        recommendations: DataFrame,
        retrievers: DataFrame,
    ):
        metrics_schema = "liked_events bigint, hit_events bigint, hit_share double"
        key = ["retriever", "day_start"]
        super().__init__(
            spark, path, f"retriever string, day_start bigint, {metrics_schema}", key
        )
        self.offers = recommendations.select("retriever", *USER_MOVIE_KEY)
        self.retrievers = retrievers

    def days_with_likes(self) -> DataFrame:
        """Return the daily metrics, excluding days whose likes were all retracted by corrections."""
        return self.read().filter("liked_events > 0")

    def revised(self, changes: DataFrame) -> DataFrame:
        is_liked, was_liked = (
            meets_threshold(col(name), MIN_LIKED_RATING).cast("int")
            for name in ("rating", "previous_rating")
        )
        day = day_start(col("rated_at")).alias("day_start")
        like_deltas = (
            changes.filter(is_liked != was_liked)
            .groupBy(*USER_MOVIE_KEY, day)
            .agg(F.sum(is_liked - was_liked).alias("step"))
        )
        daily_deltas = like_deltas.groupBy("day_start").agg(
            F.sum("step").alias("liked")
        )
        hit_deltas = like_deltas.join(
            prefilter_by_keys(
                self.offers, like_deltas.select(USER_MOVIE_KEY).distinct()
            ),
            USER_MOVIE_KEY,
        )
        deltas = repeat_for_each_value(daily_deltas, self.retrievers).unionByName(
            hit_deltas, allowMissingColumns=True
        )
        totals = self._new_totals(
            deltas, liked_events=zeroifnull("liked"), hit_events=zeroifnull("step")
        )
        return totals.withColumn("hit_share", try_divide("hit_events", "liked_events"))


class UserHistories(StoredTable):
    """Each user's rating history, built from all ledger events."""

    def __init__(self, spark: SparkSession, path: str):
        history_schema = "movie_ids array<bigint>, rating_counts array<bigint>, rating_sums array<double>"
        super().__init__(spark, path, f"user_id bigint, {history_schema}", ["user_id"])

    def catch_up(self, ledger: StoredTable) -> None:
        """Rebuild histories only for users whose events changed."""
        processed_version = self.position or 0
        source_version = ledger.log.version
        if processed_version < source_version:
            events = (
                ledger.lookup(distinct_users(ledger.added_since(processed_version)))
                if processed_version
                else ledger.read()
            )
            self.add(build_user_histories(events), source_version)


class NeighborLists(StoredTable):
    """Each movie's ``count`` nearest neighbors, computed from all ledger events."""

    def __init__(self, spark: SparkSession, path: str, count: int = 100):
        schema = "movie_id bigint, rank_no int, neighbor_id bigint, similarity double"
        super().__init__(spark, path, schema, ["movie_id"])
        self.histories = UserHistories(spark, f"{path}/histories")
        self.count = count

    def catch_up(self, ledger: StoredTable) -> None:
        """Recompute neighbors for movies that share a rater with a movie whose ratings changed.

        A new rating changes its movie's vector norm, and therefore all of that movie's similarities.
        Similarities between other movies are unaffected.
        """
        processed_version = self.position or 0
        source_version = ledger.log.version
        if processed_version == source_version:
            return
        with scratch_scope():
            self.histories.catch_up(ledger)
            histories = ensure_size_stats(self.histories.read())
            affected_movies = (
                _find_affected_movies(histories, ledger.added_since(processed_version))
                if processed_version
                else None
            )
            self.add(
                find_nearest_neighbors(histories, self.count, of=affected_movies),
                source_version,
            )


def _find_affected_movies(histories: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the movies that share a rater with a movie whose ratings changed."""
    changed_movies = (
        changes.filter("NOT rating <=> previous_rating").select("movie_id").distinct()
    )
    raters = join_lookup(
        explode_histories(histories), changed_movies, "movie_id", "left_semi"
    )
    return distinct_rated_movies(
        histories.join(raters.select("user_id").distinct(), "user_id", "left_semi")
    )


def _with_popularity(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "score", popularity(col("rating_count"), col("mean_rating"))
    )
