import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelsift.llm import queries
from reelsift.llm.hamming_join import build_cell_masks, find_hamming_edges
from reelsift.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    reference_components,
    generate_text,
    read_table_rows,
    tables_dir,
    with_conflicting_columns,
)
from tests.support import frame, rows


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "two\x0bWORDS",
        "a b c d",
        "É\xa0é x\x1cy z",
        "a b c " * 12_000,
    ],
    ids=len,
)
def test_simhash_matches_reference_implementation(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "distance, cell_rows, tile_rows",
    [(3, 256, 4096), (3, 0.01, 16), (6, 256, 50), (0, 1, 9)],
)
def test_hamming_join_components_match_brute_force(
    spark, distance, cell_rows, tile_rows
):
    rng = np.random.default_rng(distance)
    values = [0, 2**64 - 1, *rng.integers(0, 2**64, 300, np.uint64).tolist()]
    for source in [*range(300), *[5] * 400]:
        values.append(
            values[source]
            ^ sum(1 << int(bit) for bit in set(rng.integers(0, 64, distance + 1)))
        )
        values.append(
            values[source]
            ^ sum(1 << int(bit) for bit in set(rng.integers(0, 64, distance)))
        )
    fingerprints = dict(enumerate(dict.fromkeys(values)))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = frame(
        spark, "node bigint, fingerprint bigint", *enumerate(signed_fingerprints)
    )
    edges = rows(find_hamming_edges(fingerprints_df, distance, cell_rows, tile_rows))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_cell_mask_count_grows_with_corpus_size():
    mask_counts = [
        len(build_cell_masks(10**exponent, 3, 256)) for exponent in (3, 5, 8, 11)
    ]
    assert (
        mask_counts == sorted(mask_counts)
        and mask_counts[0] == 4
        and 4 < mask_counts[-1] <= 84
    )


def test_simhash_duplicates_query_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows("documents")
    }
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert len(set(components.values())) < len(components)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert rows(queries.simhash_duplicates(spark, tables_dir())) == expected


@pytest.fixture
def odd_documents(spark):
    long_text = generate_text(1, 30_000)
    records = [
        (9, long_text),
        (4, f"{long_text} And one more."),
        (2, None),
        (3, ""),
        (5, " "),
        (7, "twice"),
        (7, "twice"),
    ]
    return with_conflicting_columns(
        frame(
            spark,
            DOCUMENTS_SCHEMA,
            *records,
            (8, "TWICE"),
            (None, long_text),
            (6, "alone"),
        )
    )


def test_groups_edge_case_documents(odd_documents, any_limits):
    groups = rows(find_near_duplicate_groups(odd_documents), "doc_id", "component_id")
    assert groups == [
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 2),
        (6, 6),
        (7, 7),
        (7, 7),
        (8, 7),
        (9, 4),
        (None, None),
    ]


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert rows(deduplicated_df, "doc_id") == [(2,), (4,), (6,), (7,), (None,)]
