"""Command-line interface. Run ``python -m reelsift COMMAND``, or pass ``__main__.py`` to spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from reelsift.config import TrainingConfig
from reelsift.plans.ingest import prepare_from_files
from reelsift.plans.promotion import retrain
from reelsift.plans.refresh import RatingStore
from reelsift.plans.serving import recommend_in_batch
from reelsift.plans.training import STAGES, TrainingJob
from reelsift.queries import all_queries
from reelsift.schema import InvalidDataError
from reelsift.session import build_session
from reelsift.sources.inputs import read_movies, read_ratings
from reelsift.storage.registry import ModelRegistry
from reelsift.streaming.ratings import CsvLandingZoneLoader
from reelsift.streaming.runner import run_available_now


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its summary. Exit with an error message on missing or invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelsift").setLevel(logging.INFO)
    try:
        print(options.run(SparkSession.getActiveSession() or build_session(), options))
    except (InvalidDataError, FileNotFoundError) as error:
        raise SystemExit(f"reelsift: {error}") from error


def _run_train(spark: SparkSession, options: argparse.Namespace) -> str:
    """Train and evaluate both stages, and save the model. Run it again to resume."""
    summary = TrainingJob(spark, _load_config(options)).run(options.stop_after)
    return json.dumps(summary, indent=2, sort_keys=True)


def _run_retrain(spark: SparkSession, options: argparse.Namespace) -> str:
    """Train a new model version and promote it unless the current version performs better."""
    config = _load_config(options)
    version = retrain(spark, config, options.updates)
    return f"version {version} is trained, and version {ModelRegistry(spark, config.output_dir).current} is in service"


def _load_config(options: argparse.Namespace) -> TrainingConfig:
    return TrainingConfig.from_dict(
        json.loads(options.config.read_text(encoding="utf-8"))
    )


def _run_recommend(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write top-k movie recommendations for a list of users as CSV, using a saved model."""
    serving_args = (
        options.num_candidates,
        options.top_k,
        options.plugins,
        options.model_version,
    )
    result = recommend_in_batch(
        spark, options.model_dir, options.users, options.output, *serving_args
    )
    return f"{result.row_count} recommendations are in {result.folder}"


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> str:
    """Load ratings and catalog CSV files into cleaned tables, quarantining invalid lines."""
    paths = options.ratings, options.movies, options.output
    ratings, movies = prepare_from_files(spark, *paths, options.strict)
    return (
        f"{ratings.count()} ratings and {movies.count()} movies are in {options.output}"
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    """Upsert a batch of ratings and update the statistics, popularity and neighbor lists."""
    store = RatingStore(
        spark,
        options.output,
        period_days=options.period_days,
        user_buckets=options.user_buckets,
    )
    new_ratings = read_ratings(spark, options.ratings)
    movies = read_movies(spark, options.movies)
    store.refresh(new_ratings, movies, options.delivery_no)
    if options.compact:
        store.ratings.compact()
    return f"delivery {options.delivery_no} is merged into {options.output}"


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> str:
    """Ingest each ratings CSV file in a landing directory exactly once."""
    loader = CsvLandingZoneLoader(spark, options.output)
    writer = loader.watch(options.folder, read_movies(spark, options.movies))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)
    return f"{loader.files.read().count()} files have been taken into {options.output}"


def _run_query(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run a built-in query on a directory of tables and write the result as Parquet."""
    query = all_queries()[options.name]
    query_kwargs = (
        {"output_dir": options.state_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    query(spark, options.data_dir, **query_kwargs).write.parquet(options.output)
    return f"the result of {options.name} is in {options.output}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelsift", description="Two-stage movie recommendation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    train_cmd = add_command("train", _run_train)
    train_cmd.add_argument(
        "--config", type=Path, required=True, help="a JSON file of settings"
    )
    train_cmd.add_argument("--stop-after", choices=STAGES, help="the last stage to run")

    retrain_cmd = add_command("retrain", _run_retrain)
    retrain_cmd.add_argument(
        "--config",
        type=Path,
        required=True,
        help="settings; versions are kept in their output_dir",
    )
    retrain_cmd.add_argument(
        "--updates",
        nargs="*",
        default=[],
        help="all later deliveries of ratings, oldest first",
    )

    recommend_cmd = add_command(
        "recommend",
        _run_recommend,
        model_dir="the output folder of a training job",
        users="a table, CSV files with a userId column, or files with one id per line",
        output="the folder for the deliveries",
    )
    recommend_cmd.add_argument(
        "--num-candidates", type=int, default=100, help="retrieved per user"
    )
    recommend_cmd.add_argument(
        "--top-k", type=int, default=10, help="delivered per user"
    )
    recommend_cmd.add_argument(
        "--model-version",
        type=int,
        help="of a retrained model; by default the one in service",
    )
    recommend_cmd.add_argument(
        "--plugins",
        nargs="*",
        type=resolve_name,
        default=[],
        help="your own retrieval models, as module:Class",
    )

    prepare_cmd = add_command(
        "prepare",
        _run_prepare,
        ratings="a CSV file or a folder of them",
        movies="a CSV file or a folder of them",
        output="the folder for the tables",
    )
    prepare_cmd.add_argument(
        "--strict", action="store_true", help="fail on any bad file or line"
    )

    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        ratings="the delivery",
        movies="the catalog",
        output="the folder of the tables",
    )
    refresh_cmd.add_argument(
        "--delivery-no",
        type=int,
        required=True,
        help="a higher number overrides a lower",
    )
    refresh_cmd.add_argument(
        "--period-days", type=int, default=91, help="of one partition of a new table"
    )
    refresh_cmd.add_argument(
        "--user-buckets",
        type=int,
        default=1,
        help="partitions per period of a new table",
    )
    refresh_cmd.add_argument(
        "--compact", action="store_true", help="then rewrite the ratings as one folder"
    )

    watch_cmd = add_command(
        "watch",
        _run_watch,
        folder="where files land",
        movies="the catalog",
        output="the job's folder",
    )
    watch_cmd.add_argument(
        "--every", help="keep looking at this interval, such as '1 minute'"
    )

    query_cmd = add_command(
        "query",
        _run_query,
        data_dir="the folder of NAME.parquet tables",
        output="a new folder",
    )
    descriptions = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in descriptions.items()
    )
    query_cmd.add_argument(
        "name", choices=descriptions, metavar="NAME", help="one of the queries below"
    )
    query_cmd.add_argument(
        "--state-dir",
        default="",
        help="where a query keeps the models or tables it stores",
    )
    return parser
