"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, coalesce, col, count, when

from reelsift.llm.components import connected_components
from reelsift.llm.hamming_join import find_hamming_edges
from reelsift.scaling.joins import join_lookup, join_wide
from reelsift.scaling.ordering import top_k_per_group
from reelsift.scaling.sizes import fit_partitions_to_source
from reelsift.schema import quoted_columns, require_positive, unique_column_name
from reelsift.storage.scratch import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of the text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is ASCII-lowercased
    and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Apply ``compute_simhash`` to a text column, treating null as an empty string."""
    require_positive(shingle_words=shingle_words)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    text = col(text) if isinstance(text, str) else text
    return arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated
    before the join, so a group of exact duplicates contributes only one row to it. Null, empty and blank
    texts have fingerprint zero and are matched normally. Rows with duplicate ids are all returned. Rows
    with a null id are never matched and have a null component. Empty input produces empty output, and
    other columns are ignored.
    """
    fingerprints = documents.select(
        col(id_column).cast("long"), fingerprint(text_column, shingle_words)
    )
    fingerprints = materialize(fingerprints.toDF("id", "fingerprint"))
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("node"), count("id").alias("copies")
    )
    nodes = materialize(
        fit_partitions_to_source(nodes.filter("copies > 0"), fingerprints)
    )
    roots = connected_components(find_hamming_edges(nodes, max_distance), nodes)
    root_lookup = nodes.join(roots, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    root_lookup = root_lookup.selectExpr("fingerprint", "coalesce(root, node) AS root")
    component_id = when(col("id").isNotNull(), coalesce("root", "id")).alias(
        "component_id"
    )
    labelled = join_lookup(
        fingerprints,
        fit_partitions_to_source(root_lookup, nodes),
        "fingerprint",
        "left",
    )
    return labelled.select(col("id").alias(id_column), "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``.

    Rows that share an id count as one document, represented by the first row when sorted by text.
    Rows with a null id are kept, and all columns are preserved.
    """
    groups = find_near_duplicate_groups(
        documents, max_distance, shingle_words, id_column, text_column
    )
    is_canonical = bool_or(col(id_column) == col("component_id")).alias("leads")
    id_stats = (
        groups.dropna(subset=id_column)
        .groupBy(id_column)
        .agg(is_canonical, count("*").alias("repeats"))
    )
    duplicate_ids = materialize(
        fit_partitions_to_source(
            id_stats.filter("NOT leads OR repeats > 1"), documents.select(id_column)
        )
    )

    deduplicated = join_wide(
        documents, duplicate_ids.select(id_column), id_column, "left_anti"
    )
    repeated_canonical_ids = duplicate_ids.filter("leads").select(id_column)
    if not repeated_canonical_ids.isEmpty():
        rank_column = unique_column_name("repeat_no", documents)
        repeated_rows = join_wide(
            documents, repeated_canonical_ids, id_column, "left_semi"
        )
        deduplicated = deduplicated.union(
            top_k_per_group(
                repeated_rows, [id_column], [text_column], 1, rank_column
            ).drop(rank_column)
        )
    return deduplicated.select(quoted_columns(documents))
