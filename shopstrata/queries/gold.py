"""Gold summary queries: full builds, incremental refreshes and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.analytics.revenue import monthly_totals
from shopstrata.feeds import CUSTOMERS, FEEDS, SOURCE_FILE, Feed
from shopstrata.operators import history, summaries
from shopstrata.operators.cleaning import to_silver
from shopstrata.operators.lineage import build_order_lineage
from shopstrata.operators.relational import create_dataframe
from shopstrata.parallel import run_in_parallel
from shopstrata.plans import incremental
from shopstrata.plans.incremental import ORDER_FEEDS
from shopstrata.plans.ingestion import merge_new_files
from shopstrata.queries.inputs import (
    Layers,
    create_scratch_warehouse,
    initialize_tables,
)
from shopstrata.sources.archive import Archive, split_latest
from shopstrata.sources.csv_export import delivery_path_column
from shopstrata.sources.landing import TableLanding
from shopstrata.sources.scratch import materialize, create_scratch_folder
from shopstrata.sources.tables import MonthlyTable


def order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned order lines joined to their orders, with the line amount."""
    return Layers(spark, sf_dir).order_lines


def order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the order summary: total units and value for each order with lines."""
    return create_scratch_warehouse(spark).gold_orders.overwrite(
        Layers(spark, sf_dir).order_summary
    )


def customer_order_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, delivered and cancelled orders for each customer ID with orders."""
    return summaries.count_customer_orders(Layers(spark, sf_dir).orders)


def customer_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revenue for each customer ID with at least one delivered order line."""
    return summaries.compute_customer_revenue(Layers(spark, sf_dir).order_totals)


def customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the customer summary: order counts and delivered revenue per customer."""
    return create_scratch_warehouse(spark).gold_customers.overwrite(
        Layers(spark, sf_dir).customer_summary
    )


def reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers whose order and customer summaries do not match, with the reason."""
    layers = Layers(spark, sf_dir)
    totals = materialize(layers.order_totals, "order-totals")
    customers = summaries.customer_summary(layers.customers, totals)
    return summaries.find_summary_mismatches(summaries.order_summary(totals), customers)


def point_in_time_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's value with the customer's name and city as of the order date."""
    layers = Layers(spark, sf_dir)
    customer_history = history.build_customer_history(
        layers.archive.deliveries(CUSTOMERS)
    )
    return history.join_customer_as_of(
        layers.order_summary.drop("total_items"), customer_history
    )


def order_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new landing files into Bronze and return the source files of each order summary."""
    archive = Archive(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    bronze_data = {
        warehouse.bronze[feed]: archive.deliveries(feed).select(
            *feed.columns, delivery_path_column(feed).alias(SOURCE_FILE)
        )
        for feed in ORDER_FEEDS
    }
    initialize_tables({**bronze_data, warehouse.ledger: archive.ledger()})
    landing = TableLanding(
        archive.landing_files(), feeds=ORDER_FEEDS, source_files=True
    )
    merge_new_files(landing, warehouse, required=())
    return build_order_lineage(
        *(to_silver(table.read(), table.layout) for table in bronze_data)
    )


def refreshed_customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored customer summary from the latest batches, updating only affected rows."""
    earlier, latest = _split_latest(spark, sf_dir, FEEDS)
    warehouse = create_scratch_warehouse(spark)
    bronze_data = {warehouse.bronze[feed]: df for feed, df in earlier.items()}
    initialize_tables(
        {**bronze_data, warehouse.order_totals: incremental.order_totals(earlier)}
    )
    customers = to_silver(earlier[CUSTOMERS], CUSTOMERS)
    totals = warehouse.order_totals.read()
    warehouse.gold_customers.overwrite(summaries.customer_summary(customers, totals))

    def merge_latest_batch(feed: Feed) -> DataFrame:
        return incremental.merge_and_get_changes(warehouse.bronze[feed], latest[feed])

    incremental.refresh_gold(
        warehouse, run_in_parallel(spark, merge_latest_batch, FEEDS)
    )
    return warehouse.gold_customers.read()


def order_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order summary inserts, updates and deletes caused by the latest batches."""
    earlier, latest = _split_latest(spark, sf_dir, ORDER_FEEDS)
    return summaries.to_change_feed(incremental.compute_order_changes(earlier, latest))


def monthly_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the order summary by month, apply the latest batches and return monthly totals.

    `rewritten` is true for changed partitions and false for untouched ones.
    """
    earlier, latest = _split_latest(spark, sf_dir, ORDER_FEEDS)
    table = MonthlyTable(create_scratch_folder(spark, "orders-by-month"), "order_date")
    table.overwrite(summaries.order_summary(incremental.order_totals(earlier)))
    changed_months = incremental.apply_order_changes(
        table, incremental.compute_order_changes(earlier, latest)
    )

    flags = [(month, True) for month in changed_months]
    rewritten_df = create_dataframe(spark, flags, "order_month date, rewritten boolean")
    monthly_df = monthly_totals(table.read()).join(rewritten_df, "order_month", "full")
    return monthly_df.fillna(0).fillna(False)


def _split_latest(
    spark: SparkSession, folder: str, feeds: tuple[Feed, ...]
) -> tuple[dict[Feed, DataFrame], dict[Feed, DataFrame]]:
    """Split each feed into its earlier Bronze rows and its latest batch."""
    archive = Archive(spark, folder)
    splits = run_in_parallel(
        spark, lambda feed: split_latest(archive.deliveries(feed)), feeds
    )
    earlier = {feed: df.drop("batch_date") for feed, (df, _) in splits.items()}
    return earlier, {feed: latest for feed, (_, latest) in splits.items()}
