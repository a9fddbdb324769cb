"""Streaming Bronze ingestion, with progress tracked by a checkpoint instead of the ledger."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopstrata.feeds import SOURCE_FILE
from shopstrata.operators.csv_text import parse_rows_by_position
from shopstrata.operators.files import filter_feed_files
from shopstrata.plans.bronze import BronzeTable
from shopstrata.sources.landing import FolderLanding
from shopstrata.sources.locations import Location
from shopstrata.streaming.sinks import build_append_writer

log = logging.getLogger(__name__)


def ingest_files(
    files_df: DataFrame, folder: Location, checkpoint: Location
) -> DataStreamWriter:
    """Append the rows of each incoming feed CSV file, with its `dataset` and `file_path`."""
    return build_append_writer(
        parse_rows_by_position(filter_feed_files(files_df)), folder, checkpoint
    )


def merge_landed_files(landing: FolderLanding, table: BronzeTable) -> DataStreamWriter:
    """Merge a feed's incoming CSV files, treating each as a separate delivery.

    Files in a micro-batch are applied in name order. As long as names sort in arrival order, the
    result doesn't depend on stream lag.

    The batch ID is committed atomically with the data, so a micro-batch replayed after a restart
    is skipped. Batch IDs are scoped to one checkpoint, which is therefore stored in the table
    directory. The ledger isn't used, so tables populated by the batch job are rejected.
    """
    table.require_tracking("checkpoint")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.note("micro_batch", -1):
            notes = {"tracked_by": "checkpoint", "micro_batch": batch_id}
            table.load_in_turn(batch_df, F.col(SOURCE_FILE), run_id=batch_id, **notes)

    writer = landing.stream(table.feed).writeStream.foreachBatch(merge_batch)
    return writer.option("checkpointLocation", (table.location / "checkpoint").path)


def merge_deliveries(
    df: DataFrame, table: BronzeTable, checkpoint: Location
) -> DataStreamWriter:
    """Merge an inbox's stream of complete deliveries into Bronze, exactly once and oldest first."""
    writer = df.writeStream.option("checkpointLocation", checkpoint.path)
    return writer.foreachBatch(
        lambda batch_df, batch_id: merge_unseen_deliveries(batch_df, table, batch_id)
    )


def merge_unseen_deliveries(
    batch_df: DataFrame, table: BronzeTable, run_id: int
) -> None:
    """Merge the deliveries in a micro-batch that haven't been loaded yet.

    Each delivery's fingerprint is committed atomically with its data, so replayed micro-batches
    and duplicate handovers have no effect. Conflicting rows for an already merged date can no
    longer be applied in order, and are quarantined.
    """
    fingerprints = {
        batch_date: list(digests)
        for batch_date, digests in table.note("fingerprints", {}).items()
    }
    batch_date = F.col("batch_date").cast("string")
    delivery_key = F.concat_ws(" ", batch_date, "handover")
    # xxhash64 ignores nulls, so include a null indicator for each column.
    hash_cols = [*table.feed.columns, *map(F.isnull, table.feed.columns)]
    row_hash = F.xxhash64(*hash_cols).cast("decimal(28, 0)")
    fingerprint = F.concat_ws(" rows, ", F.count("*"), F.sum(row_hash))
    new_keys, conflicting_keys = [], []
    for date, _, key, digest in sorted(
        batch_df.groupBy(batch_date, "handover", delivery_key)
        .agg(fingerprint)
        .collect()
    ):
        if digest not in fingerprints.setdefault(date, []):
            (conflicting_keys if fingerprints[date] else new_keys).append(key)
            fingerprints[date].append(digest)
    if new_keys or conflicting_keys or not table.exists():
        merge_order = F.when(delivery_key.isin(new_keys), F.col("batch_date"))
        unseen_df = batch_df.filter(delivery_key.isin(new_keys + conflicting_keys))
        table.load_in_turn(unseen_df, merge_order, run_id, fingerprints=fingerprints)
    if conflicting_keys:
        log.warning(
            "These dates and handovers differ from what was merged: %s",
            conflicting_keys,
        )
