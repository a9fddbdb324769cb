"""Trace the order summary back to its source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import ORDER_ITEMS, ORDERS, SOURCE_FILE
from shopstrata.operators.relational import union_all
from shopstrata.operators.summaries import line_amount
from shopstrata.sources.scratch import materialize_in_small_tasks


def build_order_lineage(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order and line item source files for each order that has line items.

    Both inputs are Silver rows with a `source_file`. Each line item file reports its line count as
    `source_rows` and its unrounded total as `amount`, so an order's amounts sum to its value.
    """
    order_files = materialize_in_small_tasks(
        orders.select("order_id", SOURCE_FILE), "order-files"
    )
    aggregates = F.count("*").alias("source_rows"), F.sum(line_amount()).alias("amount")
    file_totals = items.groupBy("order_id", SOURCE_FILE).agg(*aggregates)
    line_files = materialize_in_small_tasks(file_totals, "line-files")
    sources = {
        ORDERS: order_files.join(
            line_files.select("order_id").distinct(), "order_id", "left_semi"
        ),
        ORDER_ITEMS: line_files.join(order_files, "order_id", "left_semi"),
    }
    lineage = union_all(
        df.withColumn("dataset", F.lit(feed.name)) for feed, df in sources.items()
    )
    source_rows = F.coalesce("source_rows", F.lit(1)).alias("source_rows")
    return lineage.select("order_id", "dataset", SOURCE_FILE, source_rows, "amount")
