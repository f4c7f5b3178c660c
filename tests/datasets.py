"""Input dataset builders for tests. All rows defined here, including the malformed ones, are synthetic."""

from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_EVENTS_SCHEMA = {
    "row_no": _LONG,
    "user_id": _LONG,
    "movie_id": _LONG,
    "rating": _DOUBLE,
    "rated_at": _LONG,
}
_LINES_SCHEMA = {"row_no": _LONG, "file_name": _TEXT, "raw_text": _TEXT}
SCHEMAS = {
    "ratings": _EVENTS_SCHEMA,
    "new_ratings": _EVENTS_SCHEMA,
    "movies": {"row_no": _LONG, "movie_id": _LONG, "title": _TEXT, "genres": _TEXT},
    "candidate_feed": {
        "row_no": _LONG,
        "retriever": _TEXT,
        "user_id": _LONG,
        "movie_id": _LONG,
        "score": _DOUBLE,
    },
    "user_requests": {"request_id": _LONG, "user_id": _LONG},
    "user_vectors": {"user_id": _LONG, "factors": pa.list_(_DOUBLE)},
    "movie_vectors": {"movie_id": _LONG, "factors": pa.list_(_DOUBLE), "bias": _DOUBLE},
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "user_list_lines": _LINES_SCHEMA,
}

MAX_ID = 2**63 - 1


def _make_file_rows(file_name: str, *lines: str) -> list[tuple]:
    return [(file_name, line) for line in lines]


# Rows omit the first column when it is a generated sequential ID.
EDGE_CASE_ROWS = {
    "ratings": [
        (-1, -5, 4.0, -90_000),
        (-1, -5, 0.5, -90_000),
        (-1, -5, nan, -90_000),
        (-1, MAX_ID, 4.25, 7),
        (-1, -6, inf, 7),
        (-1, -6, 1000.0, 8),
        (-1, -5, 5.0, 8),
        (MAX_ID, -7, 3.3, 1),
        (MAX_ID, -7, 4.1, 2),
        (MAX_ID, -8, 4.0, 3),
        (-2, -5, 0.49, 1),
        (-2, -99, 4.0, 1),
        (-2, -6, 4.0, 2),
    ],
    "new_ratings": [
        (-1, -5, 4.5, -90_000),
        (-1, -6, None, 8),
        (-3, -5, 5.0, -1_000_000),
        (-3, -5, 2.0, -1_000_000),
        (-3, -6, 4.0, 2_000_000_000),
    ],
    "movies": [
        (-5, "Early", "Drama"),
        (-5, None, None),
        (-6, "Padded", "　(no genres listed)\t"),
        (-7, "Pieces", "|Drama ||drama|Drama|(no genres listed)|\U0001f3ac|Ａ"),
        (-8, "Unrated", " "),
        (MAX_ID, "Last", "Café|Café"),
    ],
    "candidate_feed": [
        ("Trending", -1, -5, -0.0),
        ("Trending", -1, -6, 0.0),
        ("broken", -1, -5, nan),
        ("broken", -1, -5, -inf),
        ("covisit", MAX_ID, -8, 0.25),
        ("covisit", MAX_ID, -8, 0.75),
        ("all", -4, -99, 2.0),
        *(("content", -2, movie_id, 0.5) for movie_id in range(-300, -180)),
    ],
    "user_requests": [(None,), (-1,), (-1,), (-2,), (MAX_ID,)],
    "user_vectors": [
        (-1, [0.0] * 32),
        (-2, None),
        (-3, [1.0] * 16),
        (MAX_ID, [0.5] * 31 + [inf]),
    ],
    "movie_vectors": [
        (-5, [0.25] * 32, nan),
        (-6, [0.25] * 32, None),
        (-7, [None] + [0.25] * 31, 1.0),
        (-8, [], 1.0),
        (MAX_ID, [-0.25] * 32, inf),
    ],
    "rating_lines": [
        *_make_file_rows(
            "odd one.csv",
            '﻿"rating",userId,userId,,movieId,timestamp',
            '+.5e1,\t-001 ,x,"a ""b"", c",-5,+7',
            "NaN,1,,,-5,8",
            '"",1,,,-5,9',
            "5.,9223372036854775807,,,-5,9",
            "1e999,1,,,-5,9",
            "nan,1,,,-5,9",
            "4d,1,,,-5,9",
            "4,9223372036854775808,,,-5,9",
            "4,١,,,-5,9",
            "4,1.0,,,-5,9",
            '4,1,a"b,,-5,9',
            '4,1,"a"b,,-5,9',
            '4,1,"open,,-5,9',
            "4,1,,,-5,9,",
            " \t",
        ),
        *_make_file_rows("header only.csv", "userId,movieId,rating,timestamp"),
        *_make_file_rows(
            "blank header.csv", "", "userId,movieId,rating,timestamp", "1,-5,4,1"
        ),
        *_make_file_rows(
            "broken header.csv", 'userId,movieId,rating,timestamp,"', "1,-5,4,1,x"
        ),
    ],
    "movie_lines": _make_file_rows(
        "odd.csv",
        "title,genres,movieId",
        '"",Drama,-5',
        '" ""A"", b ",,\t-6',
        '"' + 'long "", ' * 5000 + '",Drama|Drama,-9',
        "Cut,Drama",
    ),
    "user_list_lines": [
        *_make_file_rows(
            "odd.Csv", "note,userId", "a,007", 'b,"　7"', "c,", "d", "e,seven", ""
        ),
        *_make_file_rows("odd.csv.txt", "userId", "007", " 7", '"7"', "-0", ""),
    ],
}


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all ten tables as Parquet, defaulting to empty tables for any not provided."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_sample_with_edge_cases(source_dir: str, output_dir: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = _make_arrow_table(name, rows, first_no=10**12)
        sample = pq.read_table(
            f"{source_dir}/{name}.parquet", columns=edge_cases.column_names
        )
        pq.write_table(
            pa.concat_tables([edge_cases, sample.cast(edge_cases.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_clustered_ratings(
    output_dir: Path, num_users: int = 240, num_movies: int = 160, num_clusters: int = 4
) -> str:
    """Write a dataset in which users rate movies in their own cluster more often and more highly.

    The data is skewed: one user accounts for a third of all ratings.
    """
    rng = np.random.default_rng(0)
    popularity = 1 / (8 + np.arange(num_movies))

    def generate_events(user_id: int, count: int) -> list[tuple]:
        in_cluster = np.arange(num_movies) % num_clusters == user_id % num_clusters
        weights = popularity * np.where(in_cluster, 12, 1)
        movie_ids = rng.choice(num_movies, count, p=weights / weights.sum())
        rating_values = np.clip(
            np.rint(2 * rng.normal(np.where(in_cluster[movie_ids], 4.2, 2.5), 0.7)) / 2,
            0.5,
            5,
        )
        return [
            (user_id, *event)
            for event in zip(movie_ids, rating_values, rng.integers(10**7, size=count))
        ]

    ratings = [
        event
        for user_id in range(num_users)
        for event in generate_events(user_id, rng.integers(1, 40))
    ]
    feed = [
        (retriever, user_id, movie_id, rng.normal(scale=scale))
        for retriever, scale in (("trending", 5.0), ("covisit", 0.3))
        for user_id in range(num_users + 5)
        for movie_id in rng.integers(num_movies + 5, size=12)
    ]
    return write_tables(
        output_dir,
        ratings=ratings
        + generate_events(7, len(ratings) // 2)
        + EDGE_CASE_ROWS["ratings"][:4]
        + [(-1, 0, 1.0, 9)],
        new_ratings=[
            event
            for user_id in range(0, num_users + 9, 3)
            for event in generate_events(user_id, 6)
        ],
        movies=[
            (n, f"M{n}", f"G{n % num_clusters}|H{n % 7}") for n in range(num_movies)
        ]
        + EDGE_CASE_ROWS["movies"],
        candidate_feed=feed + EDGE_CASE_ROWS["candidate_feed"][:7],
        user_requests=[(user_id,) for user_id in range(0, num_users + 30, 5)]
        + EDGE_CASE_ROWS["user_requests"],
        user_vectors=[(n, rng.normal(0, 0.1, 32)) for n in range(num_users)]
        + EDGE_CASE_ROWS["user_vectors"],
        movie_vectors=[(n, rng.normal(0, 0.1, 32), 0.1) for n in range(num_movies)]
        + EDGE_CASE_ROWS["movie_vectors"],
    )


def _make_arrow_table(name: str, rows: list[tuple], first_no: int = 1) -> pa.Table:
    columns = SCHEMAS[name]
    if not name.endswith("vectors"):
        rows = [(row_no, *row) for row_no, row in enumerate(rows, first_no)]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
