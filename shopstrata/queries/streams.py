"""Streaming queries that replay data from the archive.

Each query replays its input in two batches. The stream stops after the first batch and restarts
from its checkpoint to process the second.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopstrata.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS
from shopstrata.operators.cleaning import get_valid_rows
from shopstrata.operators.csv_text import parse_rows_by_position, count_rows_per_file
from shopstrata.operators.files import filter_feed_files
from shopstrata.parallel import run_in_parallel
from shopstrata.queries.inputs import AS_OF, create_scratch_warehouse
from shopstrata.sizing import bounded_tasks
from shopstrata.sources.archive import Archive
from shopstrata.sources.csv_export import CsvExport
from shopstrata.sources.landing import FolderLanding
from shopstrata.sources.locations import Location
from shopstrata.sources.scratch import create_scratch_folder
from shopstrata.streaming import bronze, gold, silver
from shopstrata.streaming.inbox import Inbox
from shopstrata.streaming.quality import QualityCounters
from shopstrata.streaming.sinks import run_until_caught_up


def bronze_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream orders into Bronze, merging each batch exactly once."""
    orders = _StreamSource(Archive(spark, sf_dir).deliveries(ORDERS))
    table = create_scratch_warehouse(spark).bronze[ORDERS]
    _replay_streams(
        [orders], bronze.merge_deliveries(orders.stream(), table, _checkpoint(spark))
    )
    return table.read()


def bronze_customers_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream customer CSV files into Bronze: the first batch, then all others at once."""
    landing = FolderLanding(create_scratch_folder(spark, "landing"))
    export = CsvExport(
        Archive(spark, sf_dir).deliveries(CUSTOMERS), CUSTOMERS, landing.root
    )
    table = create_scratch_warehouse(spark).bronze[CUSTOMERS]
    for batch_dates in (export.dates[:1] or [AS_OF], export.dates[1:]):
        export.land(batch_dates)
        run_until_caught_up(spark, bronze.merge_landed_files(landing, table))
    return table.read()


def landed_rows_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the landing area, newer files first, and count the rows ingested per CSV file."""
    landing_files = Archive(spark, sf_dir).landing_files()
    files = _StreamSource(landing_files, by="modified_at", newest_first=True)
    output_dir = create_scratch_folder(spark, "landed-rows")
    _replay_streams(
        [files], bronze.ingest_files(files.stream(), output_dir, _checkpoint(spark))
    )
    schema = parse_rows_by_position(filter_feed_files(landing_files)).schema
    return count_rows_per_file(spark.read.schema(schema).parquet(output_dir.path))


def silver_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream order lines, appending valid rows to Silver and quarantining invalid ones."""
    raw_df = Archive(spark, sf_dir).deliveries(ORDER_ITEMS)
    items = _StreamSource(raw_df)
    checkpoint = _checkpoint(spark)
    valid_dir = create_scratch_folder(spark, "silver")
    invalid_dir = create_scratch_folder(spark, "quarantine")
    writers = silver.split_by_validity(
        items.stream(), ORDER_ITEMS, valid_dir, invalid_dir, checkpoint
    )
    _replay_streams([items], *writers)
    return spark.read.schema(get_valid_rows(raw_df, ORDER_ITEMS).schema).parquet(
        valid_dir.path
    )


def silver_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate streamed customers and upsert them into Silver, keeping one row per customer."""
    customers = _StreamSource(Archive(spark, sf_dir).deliveries(CUSTOMERS))
    table = create_scratch_warehouse(spark).silver[CUSTOMERS]
    writer = silver.upsert_deduplicated_rows(
        customers.stream(), CUSTOMERS, table, _checkpoint(spark)
    )
    _replay_streams([customers], writer)
    return table.read()


def quality_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all three feeds and return the cumulative results of the 13 Bronze checks."""
    archive = Archive(spark, sf_dir)
    sources = run_in_parallel(
        spark, lambda feed: _StreamSource(archive.deliveries(feed)), FEEDS
    )
    counters = QualityCounters(create_scratch_folder(spark, "quality-counters"))
    streams = {feed: source.stream() for feed, source in sources.items()}
    _replay_streams(
        list(sources.values()), counters.writer(streams, _checkpoint(spark))
    )
    return counters.results.read()


def order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the order summary from the order and order line streams.

    Newer lines are replayed first, so many arrive before their parent order.
    """
    archive = Archive(spark, sf_dir)
    orders = _StreamSource(archive.deliveries(ORDERS))
    items = _StreamSource(archive.deliveries(ORDER_ITEMS), newest_first=True)
    table = create_scratch_warehouse(spark).gold_orders
    writer = gold.upsert_order_summary(
        orders.stream(), items.stream(), table, _checkpoint(spark)
    )
    _replay_streams([orders, items], writer)
    return table.read()


class _StreamSource:
    """Replays a DataFrame through an inbox in two batches, split at the mean timestamp."""

    def __init__(
        self, rows: DataFrame, by: str = "batch_date", newest_first: bool = False
    ):
        self.rows = rows
        self.inbox = Inbox(
            create_scratch_folder(rows.sparkSession, "inbox"), rows.schema
        )
        epoch_seconds = F.unix_seconds(F.col(by).cast("timestamp"))
        is_early = epoch_seconds <= F.lit(rows.agg(F.avg(epoch_seconds)).first()[0])
        early_df = rows.filter(is_early)
        late_df = rows.filter(~is_early)
        self.waves = [late_df, early_df] if newest_first else [early_df, late_df]

    def stream(self) -> DataFrame:
        return self.inbox.stream()

    def hand_over_next_wave(self) -> None:
        self.inbox.hand_over(self.waves.pop(0))


def _replay_streams(
    sources: Sequence[_StreamSource], *writers: DataStreamWriter
) -> None:
    spark = sources[0].inbox.location.spark
    # Each partition keeps a state store open, so streams use fewer partitions than batch jobs.
    with bounded_tasks(*(source.rows for source in sources), tasks_per_partition=2):
        while sources[0].waves:
            run_in_parallel(spark, _StreamSource.hand_over_next_wave, sources)
            run_until_caught_up(spark, *writers)


def _checkpoint(spark: SparkSession) -> Location:
    return create_scratch_folder(spark, "stream-progress")
