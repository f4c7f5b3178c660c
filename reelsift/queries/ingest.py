"""Queries that ingest raw text files, provided as tables with one row per line.

``read_lines`` builds such a table from a file or directory. With ``strict``, an invalid file or line
fails the query instead of being quarantined.
"""

from pyspark.sql import DataFrame, SparkSession

from reelsift.plans.ingest import ingest_csv, ingest_user_lists, prepare_tables
from reelsift.queries.dataset import Dataset, resolve_output_dir
from reelsift.scaling.joins import join_lookup
from reelsift.schema import EVENT_KEY
from reelsift.sources.csv_files import MOVIES_CSV, RATINGS_CSV, validate_files


def ratings_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = "", strict: bool = False
) -> DataFrame:
    """Parse ratings CSVs with differing headers into one typed table, quarantining invalid lines."""
    lines = Dataset(spark, data_dir)["rating_lines"]
    return ingest_csv(lines, RATINGS_CSV, resolve_output_dir(spark, output_dir), strict)


def movies_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = "", strict: bool = False
) -> DataFrame:
    """Parse catalog CSVs into one typed table, keeping titles verbatim and quarantining invalid lines."""
    lines = Dataset(spark, data_dir)["movie_lines"]
    return ingest_csv(lines, MOVIES_CSV, resolve_output_dir(spark, output_dir), strict)


def user_list_load(
    spark: SparkSession, data_dir: str, output_dir: str = "", strict: bool = False
) -> DataFrame:
    """Load user IDs from CSV and plain-text lists, quarantining lines without a valid ID."""
    lines = Dataset(spark, data_dir)["user_list_lines"]
    return ingest_user_lists(lines, resolve_output_dir(spark, output_dir), strict)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input file's columns and count its valid lines before a run."""
    dataset = Dataset(spark, data_dir)
    ratings_report = validate_files(dataset["rating_lines"], RATINGS_CSV)
    return ratings_report.union(validate_files(dataset["movie_lines"], MOVIES_CSV))


def prepare_ratings_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str = "", strict: bool = False
) -> DataFrame:
    """Parse, clean and store raw CSVs in one job, and return the ratings joined with movie metadata."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    ratings, movies = prepare_tables(
        dataset["rating_lines"], dataset["movie_lines"], output_path, strict
    )
    return join_lookup(ratings, movies, "movie_id").select(
        *EVENT_KEY, "rating", "title", "genre_list"
    )
