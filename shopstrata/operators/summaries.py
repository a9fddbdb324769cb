"""Build Gold summaries from Silver orders, order items and customers.

Line items are aggregated per order before joining to orders, and orders per customer before
joining to customers. Both sides of each join then have one row per key, regardless of how many
line items an order has or how many orders a guest account has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import CANCELLED, CUSTOMERS, DELIVERED, ORDER_ITEMS, ORDERS
from shopstrata.functions.numbers import round_money
from shopstrata.operators.relational import join_lookup


def is_delivered() -> Column:
    """Return a predicate that matches delivered orders."""
    return F.col("status") == DELIVERED


def is_cancelled() -> Column:
    """Return a predicate that matches cancelled orders."""
    return F.col("status") == CANCELLED


def line_amount() -> Column:
    """Return a line item's quantity times its price, unrounded."""
    return F.col("quantity") * F.col("price")


def delivered_total(amount_col: str) -> Column:
    """Sum a column over delivered orders, rounding to cents only after summing."""
    return round_money(F.sum(F.when(is_delivered(), F.col(amount_col))))


def line_totals() -> list[Column]:
    """Return the aggregates for an order's line items: `total_items` and the unrounded `amount`."""
    return [
        F.sum("quantity").alias("total_items"),
        F.sum(line_amount()).alias("amount"),
    ]


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join line items to their orders and add `line_amount`."""
    return join_lookup(items, orders, ORDERS.key).select(
        *ORDERS.columns,
        "product",
        "quantity",
        "price",
        line_amount().alias("line_amount"),
    )


def order_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum `quantity` and `amount` per order and product, then inner join to orders."""
    product_totals = items.groupBy(*ORDER_ITEMS.key).agg(
        F.sum("quantity").alias("quantity"), F.sum(line_amount()).alias("amount")
    )
    return join_lookup(product_totals, orders, ORDERS.key)


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return every order with its line totals, null if it has no lines. Input to both summaries."""
    item_totals = items.groupBy("order_id").agg(*line_totals())
    return orders.select(*ORDERS.columns).join(item_totals, "order_id", "left")


def order_summary(totals: DataFrame) -> DataFrame:
    """Return the total quantity and value of each order in `order_totals` that has line items."""
    return totals.filter(F.col("amount").isNotNull()).select(
        *ORDERS.columns, "total_items", round_money("amount").alias("order_value")
    )


def count_customer_orders(orders: DataFrame) -> DataFrame:
    """Count total, delivered and cancelled orders per customer id."""
    return orders.groupBy("customer_id").agg(*_order_counts())


def compute_customer_revenue(totals: DataFrame) -> DataFrame:
    """Return revenue for each customer id in `order_totals` that has a delivered line item."""
    delivered = totals.filter(is_delivered() & F.col("amount").isNotNull())
    return delivered.groupBy("customer_id").agg(
        round_money(F.sum("amount")).alias("total_revenue")
    )


def customer_summary(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Return every customer with order counts and delivered revenue, defaulting to zero."""
    activity = totals.groupBy("customer_id").agg(
        *_order_counts(), delivered_total("amount").alias("total_revenue")
    )
    metrics = [F.coalesce(name, F.lit(0)).alias(name) for name in activity.columns[1:]]
    joined = customers.select(*CUSTOMERS.columns).join(activity, "customer_id", "left")
    return joined.select(*CUSTOMERS.columns, *metrics)


def diff_order_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return orders whose summary changed, with `old` and `new` row structs (null if absent)."""

    def pack_as_struct(summary: DataFrame, alias: str) -> DataFrame:
        return summary.select("order_id", F.struct(*summary.columns).alias(alias))

    joined = pack_as_struct(old, "old").join(
        pack_as_struct(new, "new"), "order_id", "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new")))


def to_change_feed(changes: DataFrame) -> DataFrame:
    """Convert `diff_order_summaries` output to INSERT, UPDATE or DELETE rows with a value delta."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )
    delta = F.coalesce(new["order_value"], F.lit(0.0)) - F.coalesce(
        old["order_value"], F.lit(0.0)
    )
    latest_record = F.coalesce(new, old)
    fields = ("customer_id", "order_date", "status", "total_items", "order_value")
    return changes.select(
        "order_id",
        change_type.alias("change_type"),
        *(latest_record[name].alias(name) for name in fields),
        round_money(delta).alias("value_change"),
    )


def find_summary_mismatches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile the order and customer summaries, returning mismatched customer ids and causes."""
    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("summary_orders"),
        delivered_total("order_value").alias("revenue"),
    )
    summary_orders = F.coalesce("summary_orders", F.lit(0))
    cause = F.when(F.col("total_orders").isNull(), "UNKNOWN_CUSTOMER").when(
        F.col("total_orders") > summary_orders, "ORDERS_WITHOUT_LINES"
    )
    comparison = customer_totals.join(customers, "customer_id", "full").select(
        "customer_id",
        cause.alias("cause"),
        summary_orders.alias("summary_orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("summary_revenue"),
        "total_orders",
        "total_revenue",
    )
    return comparison.filter(F.col("cause").isNotNull())


def _order_counts() -> list[Column]:
    # Silver has one row per order, so a plain count gives distinct orders in a single shuffle.
    return [
        F.count("*").alias("total_orders"),
        F.count_if(is_delivered()).alias("delivered_orders"),
        F.count_if(is_cancelled()).alias("cancelled_orders"),
    ]
