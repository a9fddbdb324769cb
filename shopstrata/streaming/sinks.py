"""Streaming sinks and query execution helpers. Each sink tolerates replayed micro-batches."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shopstrata.session import ROCKSDB_STATE_SETTINGS, using_defaults
from shopstrata.sources.locations import Location


def build_append_writer(
    df: DataFrame, folder: Location, checkpoint: Location
) -> DataStreamWriter:
    """Build a Parquet append writer. Spark's file sink provides exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=folder.path, checkpointLocation=checkpoint.path
    )


def build_foreach_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame], None], checkpoint: Location
) -> DataStreamWriter:
    """Build an update-mode writer that calls `write_batch`. A restart may replay the last batch."""
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(lambda batch_df, _: write_batch(batch_df))


def run_until_caught_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Resume the queries from their checkpoints, process all available data, and stop them."""
    with ExitStack() as stack:
        queries = []
        # A streaming query copies the session configuration when it starts.
        with using_defaults(spark, ROCKSDB_STATE_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
