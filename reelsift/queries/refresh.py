"""Queries that load a table from the initial export, then apply an incremental update."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.cleaning import clean_movies
from reelsift.plans.upserts import MovieCatalog, RatingLedger
from reelsift.plans.views import EntityStats, NeighborLists
from reelsift.queries.dataset import Dataset, resolve_output_dir
from reelsift.session import run_concurrently
from reelsift.sources.csv_files import MOVIES_CSV, check_lines, good_rows
from reelsift.storage.scratch import materialize

_EXPORT, _UPDATE = 0, 1


def ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert new, corrected and redelivered ratings and return the resulting clean ratings."""
    data = Dataset(spark, data_dir)
    ledger = RatingLedger(spark, resolve_output_dir(spark, output_dir))
    ledger.merge(data.clean(), _EXPORT)
    ledger.merge(data.clean("new_ratings"), _UPDATE)
    return ledger.effect_of(_UPDATE)


def movies_upsert(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert a newer CSV snapshot into the stored movie catalog and return the result."""
    data = Dataset(spark, data_dir)
    catalog = MovieCatalog(spark, resolve_output_dir(spark, output_dir))
    snapshot_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            clean_movies(good_rows(check_lines(data["movie_lines"], MOVIES_CSV)))
        ),
        lambda: catalog.start_from(data.catalog),
    )
    catalog.merge(snapshot_df)
    return catalog.read()


def rating_stats_refresh(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally refresh user and movie statistics and return them with their previous counts."""
    before_df, after_df = _run_view_refresh(spark, data_dir, output_dir, EntityStats)
    previous_counts = before_df.selectExpr(
        "kind", "entity_id", "rating_count AS previous_count"
    )
    joined_df = after_df.drop("bands").join(
        previous_counts, ["kind", "entity_id"], "left"
    )
    return joined_df.fillna({"previous_count": 0})


def item_neighbors_refresh(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Refresh the neighbor lists affected by new ratings and return all entries with their previous rank."""
    before_df, after_df = _run_view_refresh(spark, data_dir, output_dir, NeighborLists)
    previous_ranks = before_df.selectExpr(
        "movie_id", "neighbor_id", "rank_no AS previous_rank"
    )
    joined_df = after_df.join(previous_ranks, ["movie_id", "neighbor_id"], "left")
    return joined_df.select(*after_df.columns, "previous_rank")


def _run_view_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    view_cls: type[EntityStats | NeighborLists],
) -> tuple[DataFrame, DataFrame]:
    """Return a view's snapshots after the initial load and after the update, resuming any interrupted run."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    ledger = RatingLedger(spark, f"{folder}/ratings")
    view = view_cls(spark, f"{folder}/view")
    if not view.log.version:
        ledger.merge(data.clean(), _EXPORT)
        view.catch_up(ledger)
    ledger.merge(data.clean("new_ratings"), _UPDATE)
    view.catch_up(ledger)
    return view.read(version=1), view.read()
