"""Queries that load and merge batches into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, Feed
from shopstrata.operators import merge
from shopstrata.operators.profiling import profile_completeness
from shopstrata.operators.relational import create_dataframe, union_all
from shopstrata.parallel import run_in_parallel
from shopstrata.plans.bronze import BronzeTable
from shopstrata.plans.ingestion import merge_new_files
from shopstrata.queries.inputs import AS_OF, create_scratch_warehouse
from shopstrata.sources.archive import (
    Archive,
    get_batch_dates,
    split_earliest,
    split_latest,
)
from shopstrata.sources.csv_export import CsvExport
from shopstrata.sources.landing import ColumnBinding, FolderLanding, TableLanding
from shopstrata.sources.scratch import materialize_in_small_tasks, create_scratch_folder

ATTEMPT_SCHEMA = "dataset string, batch_date date, outcome string, conflict_keys bigint, table_rows bigint"


def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all order items as CSV landing files and load them as is into a new Bronze table."""
    landing = FolderLanding(create_scratch_folder(spark, "landing"))
    export = CsvExport(
        Archive(spark, sf_dir).deliveries(ORDER_ITEMS), ORDER_ITEMS, landing.root
    )
    export.land(export.dates or [AS_OF])
    raw_df = landing.read(landing.files(required=[ORDER_ITEMS]))[ORDER_ITEMS]
    return create_scratch_warehouse(spark).bronze[ORDER_ITEMS].load(raw_df)


def merged_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bronze customers after merging the latest batch into all earlier rows."""
    return _merge_latest(spark, sf_dir, CUSTOMERS).read()


def merged_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bronze orders after merging the latest batch into all earlier rows."""
    return _merge_latest(spark, sf_dir, ORDERS).read()


def merged_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bronze order items after merging the latest batch on order and product."""
    return _merge_latest(spark, sf_dir, ORDER_ITEMS).read()


def merge_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the conflict rows from merging each feed's latest batch, to be resolved upstream."""
    archive = Archive(spark, sf_dir)

    def find_conflicts(feed: Feed) -> DataFrame:
        conflicts_df = merge.find_conflicting_rows(
            *split_latest(archive.deliveries(feed)), feed
        )
        return conflicts_df.select(F.lit(feed.name).alias("dataset"), "*")

    return union_all(run_in_parallel(spark, find_conflicts, FEEDS).values())


def evolved_schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landing files into Bronze with schema evolution and profile column completeness."""
    landing = TableLanding(
        Archive(spark, sf_dir).landing_files(), binding=ColumnBinding.ALL_NAMED
    )
    warehouse = create_scratch_warehouse(spark)
    merge_new_files(landing, warehouse, required=())
    for feed, table in warehouse.bronze.items():
        table.create_if_missing(feed.schema.toDDL())
    return profile_completeness(
        {table.layout: table.read() for table in warehouse.bronze.values()}
    )


def strict_merges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge batches sequentially, each all or nothing, and report which were APPLIED or REFUSED."""
    archive = Archive(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)

    def attempt_merges(feed: Feed) -> list[tuple]:
        batches_df = archive.deliveries(feed)
        table = warehouse.bronze[feed]
        report, row_count = [], 0
        for batch_date in get_batch_dates(batches_df):
            batch_df = batches_df.filter(F.col("batch_date") == batch_date)
            try:
                row_count = table.load(batch_df, strict=True).count()
                report.append((feed.name, batch_date, "APPLIED", 0, row_count))
            except merge.MergeConflictError as error:
                report.append(
                    (feed.name, batch_date, "REFUSED", error.conflict_keys, row_count)
                )
        return report

    reports = run_in_parallel(spark, attempt_merges, FEEDS).values()
    return create_dataframe(
        spark, [row for report in reports for row in report], ATTEMPT_SCHEMA
    )


def replayed_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild Bronze order items by replaying all batches, with each row's batch lineage."""
    replayed_df = merge.replay_deliveries(
        Archive(spark, sf_dir).deliveries(ORDER_ITEMS), ORDER_ITEMS
    )
    return create_scratch_warehouse(spark).bronze[ORDER_ITEMS].overwrite(replayed_df)


def merge_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the read, inserted, updated and conflict row counts for each batch's merge."""
    archive = Archive(spark, sf_dir)
    metrics_df = union_all(
        merge.merge_metrics(archive.deliveries(feed), feed) for feed in FEEDS
    )
    return materialize_in_small_tasks(metrics_df, "merge-metrics")


def backfilled_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill Bronze orders: load the first batch, then merge the latest records of the rest."""
    initial_df, backfill_df = split_earliest(Archive(spark, sf_dir).deliveries(ORDERS))
    table = create_scratch_warehouse(spark).bronze[ORDERS]
    table.load(initial_df)
    return table.load(merge.get_latest_records(backfill_df, ORDERS))


def _merge_latest(spark: SparkSession, folder: str, feed: Feed) -> BronzeTable:
    table = create_scratch_warehouse(spark).bronze[feed]
    for batch_df in split_latest(Archive(spark, folder).deliveries(feed)):
        table.load(batch_df)
    return table
