"""Approximate aggregations using fixed-size sketches, for metrics too costly to compute exactly."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import truncate_to_month

# A theta sketch with 2^14 entries is exact up to that cardinality, and within 0.8% (one standard
# error) above it. It retains the smallest hashes, so the estimate is independent of row order.
THETA_LG_NOM_ENTRIES = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
# An item's count error, as a fraction of the total count, is at most 3.5 divided by this value.
MAX_ITEMS_TRACKED = 4096
# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 64


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Return monthly order counts with approximate monthly and cumulative distinct customers."""
    monthly_sketches = orders.groupBy(
        truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("orders"),
        F.theta_sketch_agg("customer_id", THETA_LG_NOM_ENTRIES).alias("sketch"),
    )
    # The window is unpartitioned, but holds only one sketch per calendar month.
    cumulative_sketch = F.theta_union_agg("sketch", THETA_LG_NOM_ENTRIES).over(
        Window.orderBy("order_month")
    )
    return monthly_sketches.select(
        "order_month",
        "orders",
        F.theta_sketch_estimate("sketch").alias("approx_customers"),
        F.theta_sketch_estimate(cumulative_sketch).alias("approx_customers_to_date"),
    )


def estimate_order_value_quantiles(order_summary: DataFrame) -> DataFrame:
    """Return order counts and approximate p50, p90 and p99 order values by month and status."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "order_value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return order_summary.groupBy(
        truncate_to_month("order_date").alias("order_month"), "status"
    ).agg(
        F.count("*").alias("orders"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each trimmed `key_value` with at least `min_share` of its `key_column`'s non-empty rows.

    Runs in a single pass and shuffles only sketches. The cutoff is 75% of `min_share`, a margin
    well beyond the sketch's error bound, so no heavy hitter is missed and no value below half of
    `min_share` is reported.
    """
    non_empty_df = df.withColumn("key_value", F.trim("key_value")).filter(
        F.col("key_value") != ""
    )
    sketch_size = max(MAX_ITEMS_TRACKED, math.ceil(32 / min_share))
    partial_sketches = (
        non_empty_df.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
        )
        .groupBy("key_column", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key_value, {sketch_size})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    # At most 2 / min_share values can each reach half of `min_share`.
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        merged_sketches.select("key_column", "rows", F.inline(top_k))
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(
            "key_column",
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_rows"),
        )
    )
