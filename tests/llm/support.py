"""Test corpus helpers and pure-Python reference implementations of the corpus operators."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import get_sample_data_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """id node root count salt salts spans blob_id holder path score rank fingerprint component_id length
start offset ids cell tile vector payload digest host rule verdict metadata copies repeat_no a.b""".split()

_SYLLABLES = "an ble de en er ing la mo nu on pe ri sha the ti vo".split()
_COMMON_WORDS = "the of and to a in is".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences deterministically from ``seed``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(12, num_words - start)))
        for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        create_map(lit("clash"), lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return df.select("*", *extra_columns)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def tables_dir(scale: str = "sf0.001") -> str:
    return get_sample_data_dir(scale)


def read_table_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{tables_dir(scale)}/{name}.parquet").to_pylist()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
