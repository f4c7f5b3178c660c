import math
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelsift.cli import main
from reelsift.operators.retrieval.popularity import PopularityModel
from reelsift.plans.refresh import RatingStore
from reelsift.plans.upserts import MovieCatalog, RatingLedger
from reelsift.plans.views import (
    EntityStats,
    GenreAffinities,
    NeighborLists,
    PopularityScores,
    WeeklyCharts,
)
from reelsift.queries import refresh_sql
from reelsift.queries.refresh import rating_stats_refresh
from reelsift.schema import InvalidDataError, MissingModelError
from reelsift.sources.tables import StoredTable
from reelsift.storage import scratch
from reelsift.storage.models import load_model, publish_model
from tests.support import (
    RAW_EVENTS_SCHEMA,
    SimulatedJobFailure,
    assert_same_rows,
    frame,
    rows,
    run_sql,
    settings,
    stop_before_publishing,
)


def test_upsert_replaces_all_rows_for_a_key_across_compactions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "owner bigint, value bigint", ["owner"])
    assert table.read().isEmpty()
    values_by_owner = {}
    for step in range(10):
        owner, values = step % 4, range(step, step + 3 - step % 3)
        table.add(
            spark.range(values.start, values.stop, 1, 1).selectExpr(
                f"{owner} owner", "id value"
            )
        )
        values_by_owner[owner] = values
    expected = sorted(
        (owner, value) for owner, values in values_by_owner.items() for value in values
    )
    assert len(table.log.record()["folders"]) == 3
    assert rows(table.read()) == expected
    assert rows(table.lookup(frame(spark, "owner bigint", (0,), (9,)))) == [(0, 8)]
    table.compact()
    assert len(table.log.record()["folders"]) == 1
    assert rows(table.read()) == expected
    assert rows(table.added_since(9)) == [(1, 9), (1, 10), (1, 11)]


def test_add_is_idempotent_per_position(spark, tmp_path):
    for position in (0, 0, 1, 0):
        StoredTable(spark, str(tmp_path), "id bigint").add(
            spark.range(position, position + 1), position
        )
    assert rows(StoredTable(spark, str(tmp_path), "id bigint").read()) == [(0,), (1,)]
    with pytest.raises(InvalidDataError, match="has other columns: id bigint"):
        StoredTable(spark, str(tmp_path), "name string")


def test_means_stay_exact_after_correcting_extreme_rating(spark, tmp_path):
    ledger = RatingLedger(spark, f"{tmp_path}/ratings")
    genres = frame(spark, "movie_id bigint, genre_list array<string>", (10, ["War"]))
    views = [
        (EntityStats(spark, f"{tmp_path}/stats"), "mean_rating", 4.0),
        (PopularityScores(spark, f"{tmp_path}/scores"), "mean_rating", 4.0),
        (GenreAffinities(spark, f"{tmp_path}/genres", genres), "affinity", 4.0),
        (
            WeeklyCharts(spark, f"{tmp_path}/charts"),
            "score",
            pytest.approx(math.log(4) * 0.8),
        ),
    ]
    for delivery_no, ratings in enumerate([(1e18, 3.0, 4.0), (1e300,), (5.0,)]):
        ledger.merge(
            frame(
                spark,
                RAW_EVENTS_SCHEMA,
                *((i, 1, 10, rating, i) for i, rating in enumerate(ratings)),
            ),
            delivery_no,
        )
        for view, *_ in views:
            view.catch_up(ledger)
    for view, column, expected in views:
        assert rows(view.read().select("rating_count", column).distinct()) == [
            (3, expected)
        ]


def test_merge_reads_only_affected_partitions(spark, tmp_path, tight_limits):
    ledger = RatingLedger(spark, str(tmp_path), period_days=365, user_buckets=2)
    year_seconds = 365 * 86_400
    ledger.merge(
        frame(
            spark,
            RAW_EVENTS_SCHEMA,
            *(
                (0, user, 10, 3.0, i * year_seconds)
                for user in range(8)
                for i in range(3)
            ),
        )
    )
    file_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("part-*.parquet")
    }
    assert len({path.parent for path in file_contents}) == 6
    # Corrupt every file that does not contain the target row, so reading any of them would fail.
    for path, content in file_contents.items():
        if not len(
            pq.read_table(
                path, filters=[("user_id", "=", 1), ("rated_at", "=", year_seconds)]
            )
        ):
            path.write_bytes(bytes(len(content)))

    RatingLedger(spark, str(tmp_path)).merge(
        frame(spark, RAW_EVENTS_SCHEMA, (0, 1, 10, 5.0, year_seconds)), delivery_no=1
    )
    assert rows(ledger.added_since(1), "rating", "previous_rating") == [(5.0, 3.0)]


def test_resumed_refresh_reports_previous_counts(spark, tastes_dir, tmp_path):
    with stop_before_publishing("view", after=1), pytest.raises(SimulatedJobFailure):
        rating_stats_refresh(spark, tastes_dir, str(tmp_path))
    expected = run_sql(tastes_dir, refresh_sql.RATING_STATS_REFRESH).fetchall()
    assert_same_rows(
        rating_stats_refresh(spark, tastes_dir, str(tmp_path)).collect(), expected
    )


def test_cli_refresh_resolves_out_of_order_deliveries_by_number(spark, tmp_path):
    movies = frame(
        spark,
        "movie_id bigint, title string, genres string",
        (10, "A", None),
        (11, "B", None),
    )
    movies.write.parquet(f"{tmp_path}/movies")
    for delivery_no, events in (2, [(1, 1, 10, 5.0, 0)]), (
        1,
        [(1, 1, 10, 1.0, 0), (2, 1, 11, 3.0, 0)],
    ):
        frame(spark, RAW_EVENTS_SCHEMA, *events).write.parquet(
            f"{tmp_path}/{delivery_no}"
        )
        path_args = (
            f"--ratings={tmp_path}/{delivery_no}",
            f"--movies={tmp_path}/movies",
            f"--output={tmp_path}/out",
        )
        main(["refresh", *path_args, f"--delivery-no={delivery_no}", "--compact"])
    store = RatingStore(spark, f"{tmp_path}/out")
    assert rows(store.stats.read(), "entity_id", "mean_rating") == [
        (1, 4.0),
        (10, 5.0),
        (11, 3.0),
    ]
    assert rows(store.popularity.read(), "movie_id", "rating_count") == [
        (10, 1),
        (11, 1),
    ]
    assert rows(store.neighbors.read(), "movie_id", "neighbor_id") == [
        (10, 11),
        (11, 10),
    ]


def test_interrupted_catalog_merge_preserves_existing_movies(spark, tmp_path):
    schema = "movie_id bigint, title string, genres string, genre_list array<string>"
    catalog = MovieCatalog(spark, f"{tmp_path}/movies")
    catalog.start_from(
        frame(spark, schema, (1, "Old", None, []), (2, "Kept", None, []))
    )
    updates = frame(spark, schema, (1, None, "War", ["War"]))
    with stop_before_publishing("movies"), pytest.raises(SimulatedJobFailure):
        catalog.merge(updates)
    assert rows(catalog.read(), "movie_id", "title") == [(1, "Old"), (2, "Kept")]
    for change_kind in ("updated", "unchanged"):
        catalog.merge(updates)
        assert rows(catalog.read(), "title", "change_kind") == [
            ("Kept", "unchanged"),
            (None, change_kind),
        ]


def test_neighbor_refresh_rewrites_only_affected_lists(spark, tmp_path):
    ledger = RatingLedger(spark, f"{tmp_path}/ratings")
    neighbor_lists = NeighborLists(spark, f"{tmp_path}/lists", 1)
    pairs = (1, 10), (1, 11), (1, 12), (2, 20), (2, 21)
    ledger.merge(
        frame(
            spark,
            RAW_EVENTS_SCHEMA,
            *((i, *pair, 4.0, 1) for i, pair in enumerate(pairs)),
        )
    )
    neighbor_lists.catch_up(ledger)
    ledger.merge(frame(spark, RAW_EVENTS_SCHEMA, (9, 3, 11, 4.0, 1)))
    neighbor_lists.catch_up(ledger)
    assert rows(neighbor_lists.added_since(1), "movie_id") == [(10,), (11,), (12,)]
    assert rows(neighbor_lists.histories.added_since(1), "user_id") == [(3,)]
    neighbors = dict(rows(neighbor_lists.read(), "movie_id", "neighbor_id"))
    assert neighbors == {10: 12, 11: 10, 12: 10, 20: 21, 21: 20}


def test_publish_model_replaces_previous_model_atomically(spark, tmp_path):
    path = f"{tmp_path}/model"
    with pytest.raises(MissingModelError, match="no fitted model"):
        load_model(spark, PopularityModel, path)
    publish_model(spark, PopularityModel(spark.range(1)), path)
    with stop_before_publishing("model"), pytest.raises(SimulatedJobFailure):
        publish_model(spark, PopularityModel(spark.range(2)), path)
    assert load_model(spark, PopularityModel, path).chart.count() == 1
    publish_model(spark, PopularityModel(spark.range(3)), path)
    assert load_model(spark, PopularityModel, path).chart.count() == 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "other.txt").write_text("not made by the library")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), scratch.scratch_scope():
            assert scratch.materialize(spark.range(3)).count() == 3
            assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "other.txt"
    ]


def test_frees_scratch_keeps_only_the_job_result(spark):
    @scratch.frees_scratch
    def sum_range(count: int):
        return scratch.materialize(spark.range(count)).groupBy().sum()

    root = Path(urlparse(scratch.scratch_root(spark)).path)
    initial_paths = set(root.glob("*"))
    with scratch.scratch_scope():
        assert rows(sum_range(4)) == [(6,)]
        assert len(set(root.glob("*")) - initial_paths) == 1
    assert set(root.glob("*")) == initial_paths


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": ""}):
            with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
                scratch.materialize(spark.range(1))
