"""Read the archive, a folder of Parquet tables containing all data received from the shop.

`raw_customers`, `raw_orders` and `raw_order_items` store each feed's fields as strings, along with
the `batch_date` of each row's source batch. `landing_files` contains the files that landed after
those batches, and `processed_raw_files` is the ledger for those files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shopstrata.feeds import FEEDS, Feed
from shopstrata.sources.ledger import LEDGER_SCHEMA
from shopstrata.sources.locations import Location

LANDING_SCHEMA = "file_path string, modified_at timestamp, content string"


class Archive:
    """Reads the archive's tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = Location(spark, folder)

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return all raw rows of the feed with their `batch_date`."""
        return self._read(f"raw_{feed.name}", feed.schema.add("batch_date", DateType()))

    def all_deliveries(self) -> dict[Feed, DataFrame]:
        """Return the raw rows of every feed, keyed by feed."""
        return {feed: self.deliveries(feed) for feed in FEEDS}

    def landing_files(self) -> DataFrame:
        """Return one row per landing file, including its full text content."""
        return self._read("landing_files", LANDING_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row for each time a run recorded a file."""
        return self._read("processed_raw_files", LEDGER_SCHEMA)

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        path = (self.location / f"{table_name}.parquet").literal_path
        return self.spark.read.schema(schema).parquet(path)


def get_batch_dates(df: DataFrame) -> list[date]:
    """Return a feed's distinct batch dates, oldest first. Collects at most one row per day."""
    return sorted(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )


def split_latest(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by `batch_date` into (earlier batches, latest batch)."""
    latest_date = F.lit(df.agg(F.max("batch_date")).first()[0])
    batch_date = F.col("batch_date")
    return df.filter(batch_date < latest_date), df.filter(batch_date == latest_date)


def split_earliest(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by `batch_date` into (earliest batch, later batches)."""
    earliest_date = F.lit(df.agg(F.min("batch_date")).first()[0])
    batch_date = F.col("batch_date")
    return df.filter(batch_date == earliest_date), df.filter(batch_date > earliest_date)
