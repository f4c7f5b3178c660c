"""Build labelled examples for the ranker: liked movies are positives, other retrieved movies are negatives.

Built-in retrievers never return a seen movie, so with them every positive gets the default score and that
feature leaks the label. ``summarize_features`` shows the extent of the leakage. Holding out some liked movies
from the retrievers with ``sample_holdout_likes`` gives positives a real score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from reelsift.functions.hashing import seeded_hash
from reelsift.operators.retrieval.lists import explode_lists, with_user_movies
from reelsift.scaling.sampling import sample_exactly
from reelsift.schema import USER_MOVIE_KEY, SEED, require_positive
from reelsift.storage.scratch import materialize

# Candidate score for a liked pair that no retriever returned.
DEFAULT_POSITIVE_SCORE = 1.0


def label_all(candidates: DataFrame, positives: DataFrame) -> DataFrame:
    """Label all positives 1 and all other candidates 0. Input pairs must be distinct."""
    pairs = candidates.join(
        positives.select(*USER_MOVIE_KEY, lit(1).alias("label")), USER_MOVIE_KEY, "full"
    )
    return pairs.select(*USER_MOVIE_KEY, "score", "label").fillna(
        {"score": DEFAULT_POSITIVE_SCORE, "label": 0}
    )


def filter_unseen_examples(examples: DataFrame, train: DataFrame) -> DataFrame:
    """Keep examples not in ``train``. Positives are assumed to be in ``train`` and are dropped before the shuffle."""
    return examples.filter("label = 0").join(
        train.select(USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY, "left_anti"
    )


def sample_holdout_likes(
    histories: DataFrame, fraction: float, min_liked_rating: float, seed: int = SEED
) -> DataFrame:
    """Sample a random ``fraction`` of each user's liked pairs, rounding the sample size up."""
    liked_ids = F.filter(
        "movie_ids", lambda _, i: get("top_ratings", i) >= min_liked_rating
    )
    hashed_likes = transform(
        liked_ids,
        lambda movie: struct(seeded_hash(seed, "hidden", "user_id", movie), movie),
    )
    user_likes = histories.select("user_id", sort_array(hashed_likes).alias("lots"))
    sampled = F.slice("lots", 1, ceil(size("lots") * fraction))
    return user_likes.select("user_id", inline(sampled).alias("lot", "movie_id")).drop(
        "lot"
    )


def sample_negatives(
    pool: DataFrame, positive_count: int, per_positive: int = 4, seed: int = SEED
) -> DataFrame:
    """Sample ``per_positive`` negatives per positive from the whole pool, without stratifying by user.

    The pool is scanned more than once. If there are no positives, the entire pool is returned.
    """
    require_positive(per_positive=per_positive)
    sample_size = positive_count * per_positive
    sampled = (
        sample_exactly(pool, USER_MOVIE_KEY, sample_size, seed) if sample_size else pool
    )
    return sampled.select(*USER_MOVIE_KEY, "score", lit(0).alias("label"))


def label_sample(
    candidates: DataFrame,
    positives: DataFrame,
    per_positive: int = 4,
    seed: int = SEED,
    assume_disjoint: bool = False,
) -> DataFrame:
    """Label all positives and sample negatives from the other candidates. Pairs must be distinct in both inputs.

    Set ``assume_disjoint`` if no candidate is a positive, to skip joining and materializing all candidates.
    """
    liked = positives.select(*USER_MOVIE_KEY, lit(1).alias("label"))
    if assume_disjoint:
        pool = candidates
        liked = liked.withColumn("score", lit(DEFAULT_POSITIVE_SCORE))
    else:
        pairs = materialize(
            candidates.select(*USER_MOVIE_KEY, "score").join(
                liked, USER_MOVIE_KEY, "full"
            )
        )
        pool = pairs.filter("label IS NULL")
        liked = pairs.filter("label = 1")
        liked = liked.fillna({"score": DEFAULT_POSITIVE_SCORE})
    return sample_negatives(pool, positives.count(), per_positive, seed).unionByName(
        liked
    )


def label_lists(
    lists: DataFrame, liked: DataFrame, per_positive: int = 4, seed: int = SEED
) -> DataFrame:
    """Label list entries found in the distinct ``liked`` pairs as positives, and sample negatives from the rest.

    Likes are joined before the lists are exploded, so individual entries are never shuffled.
    """
    with_likes = materialize(
        with_user_movies(
            lists.select("user_id", "movie_ids", "scores"), liked, "liked_ids"
        )
    )
    entries = explode_lists(with_likes)
    is_liked = array_contains("liked_ids", col("movie_id"))
    positives = materialize(
        entries.filter(is_liked).select(*USER_MOVIE_KEY, "score", lit(1).alias("label"))
    )
    return sample_negatives(
        entries.filter(~is_liked), positives.count(), per_positive, seed
    ).union(positives)
