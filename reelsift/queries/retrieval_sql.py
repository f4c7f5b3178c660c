"""DuckDB reference SQL for the exact retrieval queries."""

from reelsift.queries.common_sql import (
    LIVE_EVENTS,
    REQUESTED_USERS,
    SPLIT,
    top_k_unseen_cte,
    hybrid_merge_sql,
    build_query,
)

_POPULARITY = """
    popularity AS (
        SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating,
               ln(1 + count(*)) * avg(rating) / 5 AS score
        FROM train GROUP BY movie_id
    )"""

_VALID_VECTOR_PREDICATE = (
    "len(factors) = 32 AND len([x FOR x IN factors IF isfinite(x)]) = 32"
)
_VALID_VECTORS = f"""
    usable_movies AS MATERIALIZED (
        SELECT movie_id, factors, CASE WHEN isfinite(bias) THEN bias ELSE 0 END AS bias
        FROM movie_vectors WHERE {_VALID_VECTOR_PREDICATE}
    ),
    usable_users AS MATERIALIZED (FROM user_vectors WHERE {_VALID_VECTOR_PREDICATE})"""


def popular_lists(users_table: str, count: int) -> tuple:
    scores_sql = f"SELECT user_id, movie_id, score FROM {users_table}, popularity"
    return _POPULARITY, top_k_unseen_cte("popular_lists", scores_sql, count)


def neighbors(cte_name: str, ratings_table: str) -> str:
    return f"""
    {cte_name}_cells AS (
        SELECT user_id, movie_id, avg(rating) AS cell,
               sqrt(sum(avg(rating) ** 2) OVER (PARTITION BY movie_id)) AS norm
        FROM {ratings_table} GROUP BY user_id, movie_id
    ),
    {cte_name} AS (
        SELECT movie_id,
               row_number() OVER (PARTITION BY movie_id
                                  ORDER BY round(similarity, 9) DESC, neighbor_id)::INTEGER AS rank_no,
               neighbor_id, similarity
        FROM (SELECT a.movie_id, b.movie_id AS neighbor_id,
                     sum(a.cell * b.cell) / any_value(a.norm * b.norm) AS similarity
              FROM {cte_name}_cells a JOIN {cte_name}_cells b USING (user_id)
              WHERE a.movie_id <> b.movie_id GROUP BY ALL)
        QUALIFY rank_no <= 100
    )"""


def similar_lists(
    users_table: str,
    count: int,
    cte_name: str = "similar_lists",
    num_neighbors: int = 100,
) -> tuple:
    scores_sql = f"""
        SELECT user_id, neighbor_id AS movie_id, sum(similarity * rating) AS score
        FROM train JOIN neighbors USING (movie_id) SEMI JOIN {users_table} USING (user_id)
        WHERE rank_no <= {num_neighbors} GROUP BY user_id, neighbor_id"""
    return neighbors("neighbors", "train"), top_k_unseen_cte(
        cte_name, scores_sql, count
    )


def _vector_lists(
    cte_name: str, users_table: str, count: int, bias_expr: str = "0"
) -> tuple:
    scores_sql = f"""
        SELECT user_id, movie_id, {bias_expr} + list_dot_product(u.factors, m.factors) AS score
        FROM (FROM usable_users SEMI JOIN {users_table} USING (user_id)) u, usable_movies m"""
    return _VALID_VECTORS, top_k_unseen_cte(cte_name, scores_sql, count)


POPULARITY_SCORES = build_query(
    SPLIT,
    _POPULARITY,
    """
    SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank_no
    FROM popularity
    """,
)

POPULARITY_CANDIDATES = build_query(
    SPLIT, popular_lists("train_users", 500), "SELECT * FROM popular_lists"
)

POPULARITY_BATCH_RECOMMEND = build_query(
    SPLIT,
    REQUESTED_USERS,
    popular_lists("requested", 10),
    "SELECT *, user_id NOT IN (SELECT user_id FROM train) AS cold_start FROM popular_lists",
)

ITEM_NEIGHBORS = build_query(
    SPLIT, neighbors("neighbors", "train"), "SELECT * FROM neighbors"
)

ITEM_SIMILARITY_CANDIDATES = build_query(
    SPLIT, similar_lists("train_users", 500), "SELECT * FROM similar_lists"
)

VECTOR_CANDIDATES = build_query(
    SPLIT,
    _vector_lists("plain_lists", "user_vectors", 500),
    "SELECT * FROM plain_lists",
)

VECTOR_BIAS_CANDIDATES = build_query(
    SPLIT,
    REQUESTED_USERS,
    _vector_lists("biased_lists", "requested", 100, "bias"),
    "SELECT * FROM biased_lists",
)

FOLD_IN_RECOMMEND = build_query(
    LIVE_EVENTS,
    _VALID_VECTORS,
    """
    newcomer_cells AS (
        SELECT user_id, movie_id, avg(rating) AS cell
        FROM live_events ANTI JOIN ratings USING (user_id) GROUP BY ALL
    )""",
    top_k_unseen_cte(
        "folded_lists",
        """
        SELECT user_id, m.movie_id, sum(cell * list_dot_product(rated.factors, m.factors)) AS score
        FROM newcomer_cells JOIN usable_movies rated USING (movie_id), usable_movies m GROUP BY ALL
        """,
        10,
        seen="newcomer_cells",
    ),
    "SELECT * FROM folded_lists",
)

_SERVING_LISTS = (
    SPLIT,
    REQUESTED_USERS,
    popular_lists("requested", 100),
    similar_lists("requested", 100),
)

HYBRID_POPULARITY_SIMILARITY = build_query(
    _SERVING_LISTS,
    f"""
    SELECT * EXCLUDE (retriever_count)
    FROM ({hybrid_merge_sql({"popular_lists": 0.20, "similar_lists": 0.55}, 100)})
    """,
)

HYBRID_FROM_SAVED_STATE = build_query(
    _SERVING_LISTS,
    _vector_lists("plain_lists", "requested", 100),
    _vector_lists("biased_lists", "requested", 100, "bias"),
    hybrid_merge_sql(
        {
            "popular_lists": 0.20,
            "similar_lists": 0.55,
            "plain_lists": 0.15,
            "biased_lists": 0.10,
        },
        100,
    ),
)
