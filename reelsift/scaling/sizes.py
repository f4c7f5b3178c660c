"""Table size estimation from plan statistics and file sizes, with a row scan when those are inconclusive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelsift.session import hash_table_limit
from reelsift.storage.scratch import materialize

# Bounds on the expansion factor from Parquet, which stores repeated values once, to a join's hash table.
_LEAST_GROWTH, _MOST_GROWTH = 4, 256
_WORD_BYTES = 8
_ROW_GROUP_BYTES = 128 << 20
_FILE_BYTES = 16 << 20
_MAX_PARTITIONS = 2**31 - 1


def is_small(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the session's broadcast threshold."""
    return _estimated_bytes(table) <= _broadcast_threshold(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table can be broadcast, using in-memory size for file scans and ``is_small`` otherwise.

    If the file size is inconclusive, the rows are measured in a single scan.
    """
    if _broadcast_threshold(table) < 0 or not _is_file_scan(table):
        return is_small(table)
    limit = hash_table_limit(table.sparkSession)
    file_bytes = _estimated_bytes(table)
    if _LEAST_GROWTH * file_bytes > limit:
        return False
    return _MOST_GROWTH * file_bytes <= limit or _hash_table_bytes(table) <= limit


def ensure_size_stats(table: DataFrame) -> DataFrame:
    """Materialize the table to get reliable size statistics, unless it is small or already a file scan."""
    return table if is_small(table) or _is_file_scan(table) else materialize(table)


def repartition_if_one_row_group(table: DataFrame, unique_col: str) -> DataFrame:
    """Repartition before expensive per-row work if the table is small enough to be scanned by a single task."""
    return (
        table.repartition(unique_col)
        if _estimated_bytes(table) <= _ROW_GROUP_BYTES
        else table
    )


def fit_partitions_to_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Coalesce ``df`` before a write, using the size of ``source_df`` as an approximate upper bound.

    The session's shuffle partition count suits its largest table and would produce tiny files for a narrow one.
    """
    num_files = min(_estimated_bytes(source_df) // _FILE_BYTES, _MAX_PARTITIONS)
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, num_files))


def _estimated_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _hash_table_bytes(table: DataFrame) -> int:
    """Estimate the hash table size, allowing for a key and a pointer per row and for capacity doubling."""
    renamed_df = table.toDF(*(f"column_{i}" for i in range(len(table.columns))))
    entry_bytes = 2 * _WORD_BYTES + _variable_length_bytes(
        struct("*"), renamed_df.schema
    )
    return 2 * renamed_df.agg(zeroifnull(F.sum(entry_bytes))).first()[0]


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size, excluding its fixed one-word slot."""
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(value) + _WORD_BYTES // 2
        case ArrayType(elementType=element_type):
            fixed_bytes = (2 + F.size(value).cast("bigint")) * _WORD_BYTES
            size = aggregate(
                value,
                fixed_bytes,
                lambda acc, x: acc + _variable_length_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            size = _variable_length_bytes(map_keys(value), ArrayType(key_type))
            size += _variable_length_bytes(map_values(value), ArrayType(value_type))
        case StructType(fields=fields):
            fixed_bytes = lit((1 + len(fields)) * _WORD_BYTES)
            size = sum(
                (
                    _variable_length_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                fixed_bytes,
            )
        case _:
            return lit(0)
    return coalesce(size, lit(0))


def _broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _is_file_scan(table: DataFrame) -> bool:
    """Return whether the plan has only projections and filters over a file scan or local relation."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() in ("LogicalRelation", "LocalRelation")
