"""Ingest raw text files into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.cleaning import clean_movies, clean_ratings
from reelsift.session import run_concurrently
from reelsift.sources.csv_files import (
    MOVIES_CSV,
    RATINGS_CSV,
    CsvLayout,
    check_lines,
    fail_on_faults,
    faults,
    good_rows,
)
from reelsift.sources.lines import read_lines
from reelsift.sources.tables import StoredTable
from reelsift.sources.user_lists import USERS_CSV, check_user_lines, listed_users
from reelsift.storage.files import require_path
from reelsift.storage.scratch import materialize

REJECTED_SCHEMA = "row_no bigint, file_name string, reason string, raw_text string"
CLEAN_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rated_at bigint, rating double, row_no bigint"
)
CLEAN_MOVIES_SCHEMA = (
    "movie_id bigint, title string, genres string, genre_list array<string>"
)


def ingest_csv(
    lines: DataFrame, layout: CsvLayout, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write valid records to ``rows`` and invalid ones to ``rejected``, and return the valid records.

    If ``strict``, any validation error fails the job before output is written.
    """
    validated = _validate_lines(check_lines(lines, layout), layout, strict)
    return _write_with_rejects(
        good_rows(validated), layout.schema, validated, output_dir
    )


def ingest_user_lists(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest a mix of CSV and plain-text user lists, with the same behavior as ``ingest_csv``."""
    validated = _validate_lines(check_user_lines(lines), USERS_CSV, strict)
    return _write_with_rejects(
        listed_users(validated), USERS_CSV.schema, validated, output_dir
    )


def prepare_tables(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    output_dir: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``ratings`` and ``movies`` tables with cleaned data and return both."""
    validated_ratings, validated_movies = run_concurrently(
        rating_lines.sparkSession,
        lambda: _validate_lines(
            check_lines(rating_lines, RATINGS_CSV), RATINGS_CSV, strict
        ),
        lambda: _validate_lines(
            check_lines(movie_lines, MOVIES_CSV), MOVIES_CSV, strict
        ),
    )
    raw_movies = good_rows(validated_movies)
    ratings = clean_ratings(good_rows(validated_ratings), raw_movies)
    movies = clean_movies(raw_movies)
    tables = run_concurrently(
        rating_lines.sparkSession,
        lambda: _write_with_rejects(
            ratings, CLEAN_RATINGS_SCHEMA, validated_ratings, f"{output_dir}/ratings"
        ),
        lambda: _write_with_rejects(
            movies, CLEAN_MOVIES_SCHEMA, validated_movies, f"{output_dir}/movies"
        ),
    )
    return tuple(tables)


def prepare_from_files(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run ``prepare_tables`` on the ratings and movies paths, each a CSV file or a directory of them."""
    for path in (ratings_path, movies_path):
        require_path(spark, path)
    lines = read_lines(spark, ratings_path), read_lines(spark, movies_path)
    return prepare_tables(*lines, output_dir, strict)


def _validate_lines(lines: DataFrame, layout: CsvLayout, strict: bool) -> DataFrame:
    validated = materialize(lines)
    if strict:
        fail_on_faults(validated, layout.kind)
    return validated


def _write_with_rejects(
    valid_rows: DataFrame, schema: str, validated: DataFrame, output_dir: str
) -> DataFrame:
    spark = valid_rows.sparkSession
    table = StoredTable(spark, f"{output_dir}/rows", schema)
    rejected_table = StoredTable(spark, f"{output_dir}/rejected", REJECTED_SCHEMA)
    run_concurrently(
        spark,
        lambda: table.replace(valid_rows),
        lambda: rejected_table.replace(faults(validated)),
    )
    return table.read()
