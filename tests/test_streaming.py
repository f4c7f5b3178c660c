"""Tests for resuming streaming queries that were interrupted between writes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from reelsift.queries import streams, streams_sql
from reelsift.streaming.candidates import TopKCandidates
from reelsift.streaming.ratings import CsvLandingZoneLoader
from reelsift.streaming.runner import (
    build_foreach_batch_writer,
    replay_as_stream,
    run_available_now,
)
from tests.support import (
    SCORED_SCHEMA,
    assert_same_rows,
    frame,
    rows,
    run_sql,
    stop_before_publishing,
)


@pytest.mark.parametrize(
    "name, stopped_table",
    [
        ("stream_popularity_scores", "popularity"),
        ("stream_weekly_popularity", "weekly_charts"),
        ("stream_holdout", "ratings"),
        ("stream_recommend_requests", "answers"),
    ],
)
def test_resumed_stream_matches_uninterrupted_result(
    spark, sample_dir, tmp_path, name, stopped_table
):
    query = getattr(streams, name)
    with stop_before_publishing(stopped_table, after=1):
        with pytest.raises(StreamingQueryException, match="stopped before publishing"):
            query(spark, sample_dir, str(tmp_path))
    expected = run_sql(sample_dir, getattr(streams_sql, name.upper())).fetchall()
    assert_same_rows(query(spark, sample_dir, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize("first_files", [1, 3])
def test_replay_of_growing_table_emits_each_row_exactly_once(
    spark, tmp_path, first_files
):
    (tmp_path / "table").mkdir()
    batches = []
    for num_files in range(1, first_files + 3):
        pq.write_table(
            pa.table({"id": range(30 * num_files - 30, 30 * num_files)}),
            tmp_path / f"table/{num_files}.parquet",
        )
        if num_files >= first_files:
            stream = replay_as_stream(spark, f"{tmp_path}/table", f"{tmp_path}/replay")
            run_available_now(
                build_foreach_batch_writer(
                    stream,
                    f"{tmp_path}/job",
                    lambda batch, _: batches.append(rows(batch)),
                )
            )
            assert len(batches) >= 3
            assert sorted(sum(batches, [])) == [(i,) for i in range(30 * num_files)]


def test_evicted_movie_reenters_top_k_with_higher_score(spark, tmp_path):
    schema = f"retriever string, {SCORED_SCHEMA}"
    top_k = TopKCandidates(spark, f"{tmp_path}/lists")
    for scores, expected in [
        ({5: 0.1, 6: 0.2}, [6, 5]),
        ({7: 0.3, 6: 0.0}, [7, 6]),
        ({5: 0.9}, [5, 7]),
    ]:
        new_candidates = frame(
            spark, schema, *(("a", 1, *entry) for entry in scores.items())
        )
        new_candidates.write.parquet(f"{tmp_path}/in", mode="append")
        run_available_now(
            top_k.follow(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), k=2)
        )
        assert rows(top_k.read(), "rank_no", "movie_id") == list(enumerate(expected, 1))


def test_landing_zone_loads_each_file_once_and_tolerates_malformed_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "in"
    loader = CsvLandingZoneLoader(spark, f"{tmp_path}/job")
    landing_dir.mkdir()

    def run_loader() -> None:
        run_available_now(
            loader.watch(str(landing_dir), frame(spark, "movie_id bigint", (2,)))
        )

    # Synthetic input files, some intentionally malformed.
    (landing_dir / "a.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,4,9\n1,2,4,9\n1,2,4,3\n1,2\n"
    )
    (landing_dir / "b.csv").write_text("user,movie\n")
    with stop_before_publishing("files"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        run_loader()
    (landing_dir / "c.csv").write_text(
        "timestamp,rating,movieId,userId\n7,0,2,1\n8,4,3,1\n5,0.5,2,1\n"
    )
    (landing_dir / "d.csv").write_text("userId,movieId,rating,timestamp")
    run_loader()
    assert rows(loader.report()) == [
        ("a.csv", True, 3, 3, 9),
        ("b.csv", False, 0, None, None),
        ("c.csv", True, 1, 5, 5),
        ("d.csv", True, 0, None, None),
    ]
    assert rows(loader.rejected.read(), "file_name", "raw_text") == [
        ("a.csv", "1,2"),
        ("b.csv", "user,movie"),
    ]
    rows_in_arrival_order = rows(loader.rows.read(), "row_no", "rated_at")
    assert [rated_at for _, rated_at in rows_in_arrival_order] == [9, 9, 3, 5]
