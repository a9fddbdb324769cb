"""Clean streaming data using the same rules as the batch job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shopstrata.feeds import Feed
from shopstrata.operators.cleaning import get_rejected_rows, to_silver, get_valid_rows
from shopstrata.sources.locations import Location
from shopstrata.sources.tables import KeyedTable
from shopstrata.streaming.sinks import build_append_writer, build_foreach_batch_writer


def split_by_validity(
    df: DataFrame,
    feed: Feed,
    silver: Location,
    quarantine: Location,
    checkpoint: Location,
) -> list[DataStreamWriter]:
    """Append cleaned valid rows to Silver and quarantine invalid rows unchanged."""
    return [
        build_append_writer(get_valid_rows(df, feed), silver, checkpoint / "silver"),
        build_append_writer(
            get_rejected_rows(df, feed), quarantine, checkpoint / "quarantine"
        ),
    ]


def upsert_deduplicated_rows(
    df: DataFrame, feed: Feed, silver: KeyedTable, checkpoint: Location
) -> DataStreamWriter:
    """Upsert the valid row that sorts first for each incoming customer or order key.

    There is no watermark, because a row that sorts earlier takes precedence however late it
    arrives. The state holds one row per key.
    """
    return build_foreach_batch_writer(to_silver(df, feed), silver.upsert, checkpoint)
