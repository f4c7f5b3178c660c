"""Exact-size uniform sampling without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, shiftrightunsigned

from reelsift.functions.hashing import seeded_hash
from reelsift.schema import SEED

_LOT_BITS = 60
_BITS_PER_PASS = 10
_LARGEST_SORTED_BIN = 100_000


def sample_exactly(
    rows: DataFrame, key: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. Rows must be unique on ``key``.

    Selects the rows with the smallest seeded hashes of their key. Successive histograms locate the bin
    containing the cutoff, narrowing the range about 1000x per pass, and only that bin is sorted.
    """
    key_hash = shiftrightunsigned(seeded_hash(seed, "sample", *key), 64 - _LOT_BITS)
    candidates, remaining = rows, size
    for shift in range(_LOT_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bin_id = shiftright(key_hash, shift)
        for cutoff_bin, bin_size in sorted(
            candidates.groupBy(bin_id).count().collect()
        ):
            if bin_size >= remaining:
                break
            remaining -= bin_size
        else:
            return rows
        candidates = rows.filter(bin_id == cutoff_bin)
        if bin_size <= _LARGEST_SORTED_BIN:
            break
    return rows.filter(bin_id < cutoff_bin).union(
        candidates.orderBy(key_hash, *key).limit(remaining)
    )
