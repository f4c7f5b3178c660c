"""Assign pieces to the sequence positions defined by the packing recipes."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reelsift.llm.packing.recipes import Recipes, plan_recipes
from reelsift.scaling.ordering import with_global_row_number

_SLOT_COLUMNS = ("length", "pieces", "in_a_row", "origin")


def assign_piece_positions(
    pieces: DataFrame, window: int, depth: int, max_padding: int
) -> DataFrame:
    """Add ``position``, each piece's start offset in the concatenation of all sequences, including padding.

    ``pieces`` must be a materialized DataFrame of distinct, narrow rows with ``length`` at most ``window``. Rows
    are numbered by a distributed sort on length, so pieces of the same length need not share a partition.
    Only the length histogram is collected, and the size of the broadcast slot table is also bounded by the window.
    """
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = np.array(
        sorted(_iter_slots(plan_recipes(histogram, depth), window, max_padding)),
        np.int64,
    )
    slots = dict(zip(_SLOT_COLUMNS, slots.reshape(-1, len(_SLOT_COLUMNS)).T))
    slots["first_no"] = np.cumsum(slots["pieces"]) - slots["pieces"]

    sort_columns = ["length", *(name for name in pieces.columns if name != "length")]
    numbered, _ = with_global_row_number(pieces, sort_columns, "piece_no", 0)
    assigned = numbered.join(
        broadcast(pieces.sparkSession.createDataFrame(pa.table(slots))), "length"
    )
    assigned = assigned.withColumn("turn", expr("piece_no - first_no")).filter(
        "turn >= 0 AND turn < pieces"
    )
    position = expr(f"origin + turn DIV in_a_row * {window} + turn % in_a_row * length")
    return assigned.select(*pieces.columns, position.alias("position"))


def _iter_slots(
    recipes: Recipes, window: int, max_padding: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield slots as (piece length, total pieces, pieces per sequence, start position)."""
    start, unpacked = 0, Counter()
    for lengths, repeats in sorted(recipes.items()):
        counts = Counter(lengths)
        if window - sum(lengths) > max_padding:
            unpacked.update(
                {length: count * repeats for length, count in counts.items()}
            )
            continue
        slot_start = start
        for length, count in counts.items():
            yield length, count * repeats, count, slot_start
            slot_start += length * count
        start += window * repeats
    # Pieces from recipes that exceed max_padding are concatenated without gaps, across sequence boundaries.
    for length, count in sorted(unpacked.items(), reverse=True):
        yield length, count, count, start
        start += length * count
