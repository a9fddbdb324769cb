"""Business reports on revenue, customers and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.analytics import baskets, customers, estimates, revenue
from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS
from shopstrata.operators.cleaning import get_valid_rows
from shopstrata.operators.relational import union_all
from shopstrata.queries.inputs import AS_OF, Layers
from shopstrata.sources.archive import Archive

# Raw join and grouping keys that are prone to data skew.
JOIN_COLUMNS = (
    (ORDERS, "customer_id"),
    (ORDER_ITEMS, "order_id"),
    (ORDER_ITEMS, "product"),
)


def revenue_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily orders, cancellations, customers and delivered revenue, with a 7-day total."""
    return revenue.revenue_by_day(Layers(spark, sf_dir).order_summary)


def revenue_by_city_and_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up revenue and cancellation rate by city and month, with city and grand totals."""
    layers = Layers(spark, sf_dir)
    return revenue.revenue_by_city_and_month(layers.order_summary, layers.customers)


def product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by delivered revenue, with order, buyer and unit counts."""
    return revenue.product_performance(Layers(spark, sf_dir).order_products)


def top_customers_per_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each city, with their share of city revenue."""
    return customers.rank_top_customers_per_city(Layers(spark, sf_dir).customer_summary)


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(Layers(spark, sf_dir).orders)


def rfm_scores(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(Layers(spark, sf_dir).order_summary, as_of)


def duplicate_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group likely duplicate accounts by matching name and city across record versions."""
    customer_versions = get_valid_rows(
        Archive(spark, sf_dir).deliveries(CUSTOMERS), CUSTOMERS
    )
    return customers.find_duplicate_groups(customer_versions)


def pair_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift."""
    return baskets.compute_pair_affinity(Layers(spark, sf_dir).order_products)


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets with at least 0.1% support as candidates for product bundles."""
    return baskets.frequent_sets(Layers(spark, sf_dir).order_products)


def active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct customers with orders."""
    return estimates.estimate_active_customers(Layers(spark, sf_dir).orders)


def order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and status."""
    return estimates.estimate_order_value_quantiles(Layers(spark, sf_dir).order_summary)


def skewed_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer, order and product keys in at least 1% of a raw feed, e.g. a guest account."""
    archive = Archive(spark, sf_dir)
    keys_df = union_all(
        archive.deliveries(feed).select(
            F.lit(f"{feed.name}.{column}").alias("key_column"),
            F.col(column).alias("key_value"),
        )
        for feed, column in JOIN_COLUMNS
    )
    return estimates.find_heavy_hitters(keys_df)
