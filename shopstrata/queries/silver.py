"""Silver queries: Bronze-to-Silver cleaning, rejected rows and row count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.feeds import ALL_COLUMNS, CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, Feed
from shopstrata.operators import cleaning
from shopstrata.operators.relational import union_all
from shopstrata.plans.incremental import merge_and_get_changes, refresh_silver
from shopstrata.queries.inputs import create_scratch_warehouse, initialize_tables
from shopstrata.sources.archive import Archive, split_latest


def customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild Silver customers: normalize text, drop incomplete rows and deduplicate by ID."""
    return _rebuild(spark, sf_dir, CUSTOMERS)


def orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild Silver orders: parse dates, validate statuses and deduplicate by ID."""
    return _rebuild(spark, sf_dir, ORDERS)


def order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild Silver order lines: cast quantities and prices and drop invalid lines."""
    return _rebuild(spark, sf_dir, ORDER_ITEMS)


def rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the raw rows rejected by cleaning, each with its failing column."""
    archive = Archive(spark, sf_dir)
    rejected_df = union_all(
        cleaning.get_rejected_rows(df, feed).withColumn("dataset", F.lit(feed.name))
        for feed, df in archive.all_deliveries().items()
    )
    output_df = rejected_df.select(
        "dataset", "batch_date", "failed_column", "reason", *ALL_COLUMNS
    )
    return create_scratch_warehouse(spark).quarantine.overwrite(output_df)


def row_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each feed's Bronze row count against rejected, duplicate and retained rows."""
    archive = Archive(spark, sf_dir)
    return union_all(
        cleaning.reconcile_row_counts(archive.deliveries(feed), feed) for feed in FEEDS
    )


def refreshed_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh stored Silver orders from the latest batch, writing only affected orders."""
    earlier, latest = split_latest(Archive(spark, sf_dir).deliveries(ORDERS))
    warehouse = create_scratch_warehouse(spark)
    bronze = warehouse.bronze[ORDERS]
    silver = warehouse.silver[ORDERS]
    initialize_tables(
        {
            bronze: earlier.drop("batch_date"),
            silver: cleaning.to_silver(earlier, ORDERS),
        }
    )
    refresh_silver(bronze, silver, merge_and_get_changes(bronze, latest))
    return silver.read()


def _rebuild(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    cleaned_df = cleaning.to_silver(Archive(spark, folder).deliveries(feed), feed)
    return create_scratch_warehouse(spark).silver[feed].overwrite(cleaned_df)
