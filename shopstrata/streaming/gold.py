"""Incrementally update the order summary from orders and line items arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopstrata.feeds import ORDER_ITEMS, ORDERS
from shopstrata.operators.cleaning import get_valid_rows
from shopstrata.operators.relational import union_all
from shopstrata.operators.summaries import line_totals, order_summary
from shopstrata.sources.locations import Location
from shopstrata.sources.tables import KeyedTable
from shopstrata.streaming.sinks import build_foreach_batch_writer


def upsert_order_summary(
    raw_orders_df: DataFrame,
    raw_items_df: DataFrame,
    summary: KeyedTable,
    checkpoint: Location,
) -> DataStreamWriter:
    """Upsert an order's summary whenever an order record or line item arrives.

    A stream-stream join would buffer every line item indefinitely. Aggregating the union instead
    keeps one small state row per order: its preferred version and its line item totals. Line
    items that arrive before their order are held in state as totals.
    """
    orders_df = get_valid_rows(raw_orders_df, ORDERS).select(
        "order_id", F.struct(*ORDERS.attributes).alias("version")
    )
    events_df = union_all([orders_df, get_valid_rows(raw_items_df, ORDER_ITEMS)])
    totals_df = events_df.groupBy("order_id").agg(
        F.min("version").alias("version"), *line_totals()
    )
    matched_df = totals_df.filter(F.col("version").isNotNull()).select("*", "version.*")
    return build_foreach_batch_writer(
        order_summary(matched_df), summary.upsert, checkpoint
    )
