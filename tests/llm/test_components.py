import random

import pyarrow as pa

from reelsift.llm.batches import slice_by_text_bytes, rebatch_by_key
from reelsift.llm.components import connected_components
from reelsift.session import BLOCK_ENTRIES
from tests.llm.support import reference_components
from tests.support import frame, rows, settings

SMALL_TASKS_CONF = {
    BLOCK_ENTRIES: 160,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_finds_chain_and_star_components_spanning_partitions(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(node, node + 1) for node in range(-50, 50)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2000, leaf) for leaf in range(2001, 2200)] + [
        (3500, leaf) for leaf in range(3000, 3200)
    ]
    edges_df = frame(
        spark, "x bigint, y bigint", *edges, *edges[:5], (7000, 7000), (None, 1)
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with settings(spark, SMALL_TASKS_CONF):
        actual = rows(connected_components(edges_df))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(frame(spark, "x int, y int")).isEmpty()


def test_rebatch_by_key_does_not_split_groups():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = [
        pa.record_batch({"key": keys[start : start + 2]}) for start in range(0, 10, 2)
    ]
    actual = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key", 2)]
    assert actual == [[1, 1], [2] * 5, [3], [4, 4]]


def test_oversized_text_gets_its_own_slice():
    texts = pa.array(["ab", None, "cd", "too long", "e"])
    assert [texts[span].to_pylist() for span in slice_by_text_bytes(texts, 4)] == [
        ["ab", None, "cd"],
        ["too long"],
        ["e"],
    ]
