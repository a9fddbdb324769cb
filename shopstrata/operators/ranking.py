"""Exact ranking within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.sources.scratch import materialize


def with_rank_counts(
    df: DataFrame,
    order_by: Column,
    group: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add `rows_before` (rows in the group that sort strictly earlier) and `group_rows` (its size).

    Each row counts as `weight` rows, so duplicate values can be pre-aggregated. Group columns must
    not be null.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned
    evenly and ranked within each partition, and only partition totals are summed per group. Range
    boundaries are sampled, so the partitioned rows are materialized: totals and ranks must use the
    same boundaries, even after a retry.
    """
    partitioned = df.repartitionByRange(*group, order_by).withColumns(
        {
            "_range": F.spark_partition_id(),
            "_weight": F.col(weight) if weight else F.lit(1),
        }
    )
    partitioned = materialize(partitioned, "ranges")

    group_window = Window.partitionBy(*group)
    cumulative_window = group_window.orderBy("_range")
    partition_totals = partitioned.groupBy(*group, "_range").agg(
        F.sum("_weight").alias("_size")
    )
    offsets = partition_totals.select(
        *group,
        "_range",
        (F.sum("_size").over(cumulative_window) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(group_window).alias("group_rows"),
    )

    partition_window = Window.partitionBy(*group, "_range").orderBy(order_by)
    ties_window = partition_window.rangeBetween(Window.currentRow, Window.currentRow)
    local_rows_before = F.sum("_weight").over(partition_window) - F.sum("_weight").over(
        ties_window
    )
    return partitioned.join(offsets, [*group, "_range"]).select(
        *df.columns,
        (F.col("_offset") + local_rows_before).alias("rows_before"),
        "group_rows",
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top `count` rows of each group with their 1-based `position`.

    Spark applies the group limit in each task before the shuffle, so no task gets a whole large group.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)
