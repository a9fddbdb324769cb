"""Find the records that cause checks to fail, so they can be corrected at the source."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, ORDERS, Feed
from shopstrata.functions.dates import date_or_today
from shopstrata.functions.numbers import round_money
from shopstrata.operators.cleaning import failed_column
from shopstrata.operators.ranking import with_rank_counts
from shopstrata.operators.summaries import line_amount
from shopstrata.sources.scratch import materialize


def find_duplicate_keys(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate raw keys with their `row_count` and `versions` (1 if all rows are identical)."""
    versions_df = bronze_df.groupBy(*feed.columns).count()
    key_counts_df = versions_df.groupBy(*feed.key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return key_counts_df.filter(F.col("row_count") > 1)


def find_future_orders(orders_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return Silver orders dated after `as_of` (today by default), with their `days_ahead`."""
    days_ahead_df = orders_df.withColumn(
        "days_ahead", F.datediff("order_date", date_or_today(as_of))
    )
    return days_ahead_df.filter(F.col("days_ahead") > 0)


def find_unknown_customers(
    orders_df: DataFrame, bronze_customers_df: DataFrame
) -> DataFrame:
    """Return customer IDs in Silver orders that are missing from Silver customers, with the `cause`."""
    referenced_keys_df = orders_df.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.min("order_date").alias("first_order_date")
    )
    return _find_keys_missing_from_silver(
        referenced_keys_df, bronze_customers_df, CUSTOMERS
    )


def find_unknown_orders(items_df: DataFrame, bronze_orders_df: DataFrame) -> DataFrame:
    """Return order IDs in Silver items missing from Silver orders, with the value excluded from Gold."""
    referenced_keys_df = items_df.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        round_money(F.sum(line_amount())).alias("lost_value"),
    )
    return _find_keys_missing_from_silver(referenced_keys_df, bronze_orders_df, ORDERS)


def compute_median_prices(items_df: DataFrame) -> DataFrame:
    """Compute each product's exact `median_price` without collecting its rows in a single task."""
    price_counts_df = items_df.groupBy("product", "price").agg(
        F.count("*").alias("lines")
    )
    ranked_df = with_rank_counts(
        price_counts_df, F.col("price"), group=["product"], weight="lines"
    )
    rows_before = F.col("rows_before")
    total_rows = F.col("group_rows")
    # Matches the price that spans the midpoint, or two prices if it falls exactly between them.
    spans_midpoint = (2 * rows_before <= total_rows) & (
        2 * (rows_before + F.col("lines")) >= total_rows
    )
    median = F.min("price") / 2 + F.max("price") / 2
    return (
        ranked_df.filter(spans_midpoint)
        .groupBy("product")
        .agg(median.alias("median_price"))
    )


def find_price_outliers(items_df: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return Silver items priced above `factor` times their product's median, if it is positive."""
    median = F.col("median_price")
    medians_df = materialize(
        compute_median_prices(items_df).filter(median > 0), "median-prices"
    )
    outliers_df = items_df.join(medians_df, "product").filter(
        F.col("price") > factor * median
    )
    return outliers_df.select(*items_df.columns, "median_price")


def _find_keys_missing_from_silver(
    referenced_keys_df: DataFrame, bronze_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return referenced keys with no valid row, marked REJECTED (by cleaning) or NEVER_DELIVERED."""
    (key,) = feed.key
    bronze_keys_df = bronze_df.groupBy(F.trim(key).alias(key)).agg(
        F.max(failed_column(feed).isNull()).alias("in_silver")
    )
    in_silver = F.col("in_silver")
    cause = F.when(in_silver.isNull(), "NEVER_DELIVERED").otherwise("REJECTED")
    missing_df = referenced_keys_df.join(bronze_keys_df, key, "left").filter(
        in_silver.isNull() | ~in_silver
    )
    return missing_df.select(*referenced_keys_df.columns, cause.alias("cause"))
