"""End-to-end tests for the training and serving jobs and their CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reelsift.cli import main
from reelsift.config import TrainingConfig
from reelsift.queries import preparation_sql
from reelsift.queries.evaluation_sql import POPULARITY_BASELINE_EVALUATION
from reelsift.scaling.ordering import top_k
from tests.support import (
    assert_same_rows,
    frame,
    rows,
    run_sql,
)

SMALL_CONFIG = {
    "num_candidates": 30,
    "num_similar_items": 10,
    "num_factors": 4,
    "bpr_factors": 4,
    "bpr_epochs": 1,
    "bpr_samples_per_epoch": 100,
}


def _metadata(folder) -> dict:
    return json.loads(Path(folder, "run_metadata.json").read_text())


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("model"))


def test_cli_trains_and_serves_from_csv(spark, tmp_path, capsys):
    events = (
        f"{user},{(user + n) % 7},{2 + n},{n}\n" for user in range(5) for n in range(4)
    )
    (tmp_path / "r.csv").write_text(
        "userId,movieId,rating,timestamp\n" + "".join(events)
    )
    (tmp_path / "movies.csv").write_text(
        "movieId,title,genres\n" + "".join(f"{n},T,War\n" for n in range(7))
    )
    (tmp_path / "users.txt").write_text("1\n2\n\n2\n77\n")
    config = {
        "data": {"raw_dir": str(tmp_path), "ratings_filename": "r.csv"},
        "candidate": SMALL_CONFIG,
        "evaluation": {"k_values": [1, 3]},
        "output_dir": f"{tmp_path}/model",
    }
    (tmp_path / "config.json").write_text(json.dumps(config))

    main(["train", f"--config={tmp_path}/config.json"])
    summary = json.loads(capsys.readouterr().out)
    assert (summary["status"], summary["train_rows"], summary["test_rows"]) == (
        "completed",
        15,
        5,
    )
    assert {"precision_at_1", "recall_at_3"} < set(summary)

    path_args = (
        f"--model-dir={tmp_path}/model",
        f"--users={tmp_path}/users.txt",
        f"--output={tmp_path}/served",
    )
    main(["recommend", *path_args, "--top-k=2"])
    assert capsys.readouterr().out.startswith("6 recommendations are in ")

    movies_arg = f"--movies={tmp_path}/movies.csv"
    main(
        [
            "prepare",
            f"--ratings={tmp_path}/r.csv",
            movies_arg,
            f"--output={tmp_path}/clean",
        ]
    )
    assert capsys.readouterr().out.startswith("20 ratings and 7 movies")


def test_cli_runs_query_and_reports_missing_input(spark, tastes_dir, tmp_path):
    main(
        [
            "query",
            "clean_movies",
            f"--data-dir={tastes_dir}",
            f"--output={tmp_path}/movies",
        ]
    )
    expected = run_sql(tastes_dir, preparation_sql.CLEAN_MOVIES).fetchall()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/movies").collect(), expected)
    with pytest.raises(SystemExit, match="input does not exist: .*movies.parquet"):
        main(
            [
                "query",
                "clean_movies",
                f"--data-dir={tmp_path}",
                f"--output={tmp_path}/none",
            ]
        )


@pytest.mark.parametrize(
    "setting, message",
    [
        ({"test_interactions_per_user": 0}, "test_interactions_per_user"),
        ({"negative_samples_per_positive": 0}, "negative_samples_per_positive"),
        ({"k_values": [5, 0]}, "k must be positive"),
        ({"bpr_weight": -1}, "non-negative"),
        ({"model_type": "forest"}, "unknown ranker type"),
        ({"num_candidate": 5}, "unknown settings: num_candidate"),
    ],
)
def test_config_rejects_invalid_settings(setting, message):
    default_config = json.loads(
        (Path(__file__).parents[1] / "configs" / "default.json").read_text()
    )
    assert TrainingConfig.from_dict(default_config) == TrainingConfig(
        *default_config["paths"].values()
    )
    with pytest.raises(ValueError, match=message):
        TrainingConfig.from_dict({**default_config, "changes": setting})
