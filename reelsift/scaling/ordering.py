"""Ranking and row numbering without shuffling an entire table or skewed group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelsift.functions.hashing import explode_buckets, row_salt
from reelsift.functions.scores import ranking_order
from reelsift.schema import require_positive
from reelsift.session import task_count
from reelsift.storage.scratch import materialize

SortOrder = Sequence[Column | str]

# Up to this many distinct values are inlined in the query plan as literals; larger sets use a join.
_MAX_INLINE_VALUES = 256


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    count: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    Spark limits each input partition to ``count`` rows per group before the shuffle, which mitigates
    skew. That only applies up to the window group limit threshold, so larger counts get a salted first pass.
    """

    def limit_per_group(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)

    spark = df.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(df, *group_cols, row_salt(df, task_count(spark)))
    return limit_per_group(df, *group_cols)


def top_k(
    scores: DataFrame, k: int, by: Sequence[str] = (), rounded: bool = False
) -> DataFrame:
    """Return each user's top ``k`` movies with their ``rank_no``, separately for each ``by`` group."""
    require_positive(k=k)
    group_cols = [*by, "user_id"]
    other_cols = [
        name for name in scores.columns if name not in (*group_cols, "rank_no")
    ]
    return top_k_per_group(scores, group_cols, ranking_order(rounded), k).select(
        *group_cols, "rank_no", *other_cols
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers following a total order, and return the result with its row count.

    Range partitions are sorted in parallel and materialized. Each is then offset by the row counts
    of the preceding partitions, so only one number per partition is collected.
    """
    monotonic_id = monotonically_increasing_id()
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {**_partition_id_column(), "serial": monotonic_id}
        )
    )
    offset, count = _compute_partition_offsets(sorted_df, F.count("*"))
    # The low 33 bits of monotonically_increasing_id hold the row's index within its partition.
    row_number = offset + col("serial") % (1 << 33) + start
    return (
        sorted_df.withColumn(output_col, row_number).drop("range_no", "serial"),
        count,
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add an integer column's running total using partition offsets, and return the result with the grand total."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumns(_partition_id_column())
    )
    offset, total = _compute_partition_offsets(partitioned_df, F.sum(value_col))
    window = Window.partitionBy("range_no").orderBy(*order_by)
    return (
        partitioned_df.withColumn(
            output_col, offset + F.sum(value_col).over(window)
        ).drop("range_no"),
        total,
    )


def repeat_for_each_value(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct values of a single-column DataFrame to build a report grid."""
    (field,) = values_df.schema
    distinct_df = values_df.distinct()
    first_values = [row[0] for row in distinct_df.take(_MAX_INLINE_VALUES + 1)]
    if len(first_values) <= _MAX_INLINE_VALUES:
        array_literal = lit(first_values).cast(
            f"array<{field.dataType.simpleString()}>"
        )
        return df.withColumn(field.name, explode(array_literal))
    indexed_df, count = with_global_row_number(distinct_df, [field.name], "value_no", 0)
    return (
        df.withColumn("value_no", explode_buckets(count))
        .join(indexed_df, "value_no")
        .drop("value_no")
    )


def repartition_for_compute(df: DataFrame, column: str) -> DataFrame:
    """Repartition across all cores before a step that is compute-heavy or emits far more than it reads."""
    return df.repartition(task_count(df.sparkSession), column)


def _partition_id_column() -> dict[str, Column]:
    return {"range_no": spark_partition_id()}


def _compute_partition_offsets(df: DataFrame, agg_expr: Column) -> tuple[Column, int]:
    """Return each row's offset (the sum of the preceding partitions' totals) and the grand total."""
    totals = dict(df.groupBy("range_no").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{n}L' for n in offsets)})[range_no]"), sum(
        totals.values()
    )
