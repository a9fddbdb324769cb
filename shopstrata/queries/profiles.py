"""Data profiling and change history queries over the raw batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS
from shopstrata.operators import history, profiling
from shopstrata.operators.relational import union_all
from shopstrata.sources.archive import Archive

RELATIONS = {
    "orders_to_customers": (ORDERS, CUSTOMERS),
    "items_to_orders": (ORDER_ITEMS, ORDERS),
}


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw column for nulls, blanks, padding, distinct values and maximum length."""
    return profiling.profile_columns(Archive(spark, sf_dir).all_deliveries())


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each batch's inferred types and values incompatible with the first batch's types."""
    return profiling.detect_schema_drift(Archive(spark, sf_dir).all_deliveries())


def date_format_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw order date pattern with its matching date format and row count."""
    return profiling.profile_date_formats(Archive(spark, sf_dir).deliveries(ORDERS))


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's effective-dated name and city history, which merges overwrite."""
    return history.build_customer_history(Archive(spark, sf_dir).deliveries(CUSTOMERS))


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order status transitions across batches, including statuses that Silver rejects."""
    return history.compute_status_transitions(Archive(spark, sf_dir).deliveries(ORDERS))


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report arrival delays of parent customers and orders, including those that never arrive."""
    deliveries = Archive(spark, sf_dir).all_deliveries()
    delays = {
        relation: history.compute_arrival_delays(
            deliveries[child], deliveries[parent], *parent.key
        )
        for relation, (child, parent) in RELATIONS.items()
    }
    return union_all(
        delays[name].select(F.lit(name).alias("relation"), "*") for name in delays
    )
