"""Tests for reading source files and writing outputs. All files, including malformed lines, are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from reelsift.plans.ingest import prepare_from_files
from tests.support import frame, rows, settings

RATINGS_HEADER = "userId,movieId,rating,timestamp\n"


def _write_files(folder: Path, contents_by_name: dict[str, str]) -> str:
    for name, content in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_rerunning_prepare_overwrites_clean_tables(spark, tmp_path):
    paths = f"{tmp_path}/r.csv", f"{tmp_path}/m.csv", f"{tmp_path}/out"
    for rating in (2.0, 4.5):
        ratings = f"{RATINGS_HEADER}1,2,1.0,9\n1,2,{rating},9\n1,2,0,9\n1,3,4,9\n"
        _write_files(
            tmp_path,
            {
                "r.csv": ratings,
                "m.csv": 'movieId,title,genres\n2,"A, ""B""",War|Noir\n',
            },
        )
        ratings, movies = prepare_from_files(spark, *paths)
        assert rows(ratings) == [(1, 2, 9, rating, 3)]
        assert rows(movies) == [(2, 'A, "B"', "War|Noir", ["War", "Noir"])]
