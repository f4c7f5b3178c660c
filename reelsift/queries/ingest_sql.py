"""DuckDB reference SQL for the text file ingestion queries."""

from reelsift.queries.common_sql import catalog, build_query, strip_whitespace

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'


def _parse_csv_sql(prefix: str, table: str, required_columns: list[str]) -> str:
    return f"""
    {prefix}_fields AS (
        SELECT *, CASE WHEN regexp_full_match(text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN
                   [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                    FOR f IN regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
        FROM (SELECT *, row_no = min(row_no) OVER (PARTITION BY file_name) AS is_header,
                     CASE WHEN is_header AND raw_text[1] = chr(65279) THEN raw_text[2:]
                          ELSE raw_text END AS text
              FROM {table})
    ),
    {prefix}_headers AS (
        SELECT file_name, coalesce(fields, []) AS header,
               list_sort([n FOR n IN {required_columns} IF NOT list_contains(header, n)]) AS missing,
               list_sort(list_distinct([n FOR n IN header IF n NOT IN {["", *required_columns]}])) AS extra
        FROM {prefix}_fields WHERE is_header
    ),
    {prefix}_rows AS (
        SELECT row_no, file_name,
               {", ".join(f"fields[list_position(header, '{name}')] AS {name}_text" for name in required_columns)}
        FROM {prefix}_fields JOIN {prefix}_headers USING (file_name)
        WHERE NOT is_header AND len(missing) = 0 AND len(fields) = len(header)
    )"""


def _trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


RATING_FILES = (
    _parse_csv_sql(
        "rating", "rating_lines", ["userId", "movieId", "rating", "timestamp"]
    ),
    f"""
    good_ratings AS (
        SELECT row_no, file_name, {_parse_integer_sql(_trim_sql("userId_text"))} AS user_id,
               {_parse_integer_sql(_trim_sql("movieId_text"))} AS movie_id,
               try_cast(nullif({_trim_sql("rating_text")}, 'NaN') AS DOUBLE) AS rating,
               {_parse_integer_sql(_trim_sql("timestamp_text"))} AS rated_at
        FROM rating_rows
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
          AND regexp_full_match({_trim_sql("rating_text")},
                                '|NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    )""",
)

MOVIE_FILES = (
    _parse_csv_sql("movie", "movie_lines", ["movieId", "title", "genres"]),
    f"""
    good_movies AS (
        SELECT row_no, file_name, {_parse_integer_sql(_trim_sql("movieId_text"))} AS movie_id,
               nullif(title_text, '') AS title, nullif(genres_text, '') AS genres
        FROM movie_rows WHERE movie_id IS NOT NULL
    )""",
)

CATALOG_SNAPSHOT = MOVIE_FILES, catalog("edition", "good_movies")

RATINGS_CSV_INGEST = build_query(RATING_FILES, "SELECT * FROM good_ratings")

MOVIES_CSV_INGEST = build_query(MOVIE_FILES, "SELECT * FROM good_movies")

USER_LIST_LOAD = build_query(
    _parse_csv_sql(
        "user", "(FROM user_list_lines WHERE file_name ILIKE '%.csv')", ["userId"]
    ),
    f"""
    SELECT min(row_no) AS row_no, file_name, {_parse_integer_sql(strip_whitespace("userId_text"))} AS user_id
    FROM user_rows WHERE user_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT row_no, file_name, {_parse_integer_sql(strip_whitespace("raw_text"))} AS user_id
    FROM user_list_lines WHERE file_name NOT ILIKE '%.csv' AND user_id IS NOT NULL
    """,
)

CSV_FILE_VALIDATION = build_query(
    RATING_FILES,
    MOVIE_FILES,
    " UNION ALL ".join(f"""
        SELECT '{kind}s' AS kind, file_name, missing AS missing_columns, extra AS extra_columns,
               good AS good_lines, total - 1 - good - blank AS bad_lines, blank AS blank_lines
        FROM {kind}_headers JOIN (
            SELECT file_name, count(*) AS total,
                   count(*) FILTER (row_no IN (SELECT row_no FROM good_{kind}s)) AS good,
                   count(*) FILTER (NOT is_header AND {_trim_sql("raw_text")} = '') AS blank
            FROM {kind}_fields GROUP BY file_name
        ) USING (file_name)""" for kind in ("rating", "movie")),
)

PREPARE_RATINGS_FROM_CSV = build_query(
    RATING_FILES,
    CATALOG_SNAPSHOT,
    """
    SELECT user_id, movie_id, rated_at, arg_max(rating, row_no) AS rating, title, genre_list
    FROM good_ratings JOIN edition USING (movie_id)
    WHERE isfinite(rating) AND rating >= 0.5 GROUP BY ALL
    """,
)
