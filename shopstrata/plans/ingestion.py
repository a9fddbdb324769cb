"""Ingest new landing files into Bronze and record them in the ledger, exactly once.

The three Bronze tables and the ledger can't be updated atomically, and merging a file twice would
duplicate its null-key rows. Each run therefore first logs the unrecorded files under its run id,
and each Bronze table commits that id with the merged rows. If the run is interrupted at any point,
the next one can determine which unrecorded files are already in which table.
"""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import Feed
from shopstrata.functions.dates import timestamp_or_now
from shopstrata.operators.files import filter_unrecorded_files
from shopstrata.parallel import run_in_parallel
from shopstrata.plans.warehouse import Warehouse
from shopstrata.sources.landing import Landing

log = logging.getLogger(__name__)


def merge_new_files(
    landing: Landing,
    warehouse: Warehouse,
    strict: bool = False,
    run_time: datetime | None = None,
    required: Collection[Feed] | None = None,
) -> None:
    """Load each feed's new files into Bronze as one batch, skipping feeds with no new files.

    Every discovered file path is written to the ingestion log. Invalid files are neither read nor
    recorded in the ledger, so each run reports them again until they are fixed.
    """
    for table in warehouse.bronze.values():
        table.require_tracking("ledger")
    warehouse.create_if_missing()
    pending_df = landing.screen(
        filter_unrecorded_files(landing.files(required), warehouse.ledger.read())
    )
    unrecorded_runs = _find_unrecorded_runs(warehouse)
    merged_df = _get_merged_files(warehouse, unrecorded_runs).select(
        "file_path", F.lit(True).alias("merged")
    )

    run_id = warehouse.ingestion_log.note("run_id", 0) + 1
    entries_df = pending_df.join(merged_df, "file_path", "left").withColumns(
        {
            "run_id": F.lit(run_id),
            "found_at": timestamp_or_now(run_time),
            "already_merged": F.col("merged").isNotNull(),
        }
    )
    logged_df = warehouse.ingestion_log.append(
        entries_df.hint("rebalance"), run_id=run_id
    )
    file_counts = report_files(logged_df.filter(~F.col("already_merged")))
    batch_dfs = landing.read(logged_df.filter(_was_read())) if file_counts else {}

    def ingest_feed(feed: Feed) -> None:
        batch_df = batch_dfs[feed]
        run_ids = [*unrecorded_runs[feed], run_id]
        notes = {
            "tracked_by": "ledger",
            "run_ids": run_ids,
            "new_files": file_counts[feed.name],
        }
        warehouse.bronze[feed].load(batch_df, strict, batch_df.columns, run_id, **notes)

    run_in_parallel(warehouse.spark, ingest_feed, batch_dfs)


def report_files(files_df: DataFrame) -> dict[str, int]:
    """Log a warning for each invalid file and return the number of valid files per feed."""
    is_invalid = F.col("problem").isNotNull()
    counts = dict(
        files_df.groupBy(F.when(~is_invalid, F.col("dataset"))).count().collect()
    )
    if counts.pop(None, 0):
        for invalid_file in (
            files_df.filter(is_invalid).select("file_path", "problem").toLocalIterator()
        ):
            log.warning("%s is not read: %s", *invalid_file)
    return counts


def record_merged_files(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Append to the ledger every file that is in Bronze but not recorded yet."""
    unrecorded_runs = _find_unrecorded_runs(warehouse)
    if any(unrecorded_runs.values()):
        latest_run_id = warehouse.ingestion_log.note("run_id")
        warehouse.ledger.record(
            _get_merged_files(warehouse, unrecorded_runs),
            run_time,
            run_id=latest_run_id,
        )


def _find_unrecorded_runs(warehouse: Warehouse) -> dict[Feed, list[int]]:
    """Return, per feed, the ids of the runs that changed Bronze since the last ledger write."""
    last_recorded_id = warehouse.ledger.note("run_id", 0)
    return {
        feed: [
            run_id for run_id in table.note("run_ids", []) if run_id > last_recorded_id
        ]
        for feed, table in warehouse.bronze.items()
    }


def _get_merged_files(warehouse: Warehouse, runs: dict[Feed, list[int]]) -> DataFrame:
    predicates = [
        (F.col("dataset") == feed.name) & F.col("run_id").isin(run_ids)
        for feed, run_ids in runs.items()
        if run_ids
    ]
    was_merged = reduce(or_, predicates, F.lit(False)) & _was_read()
    return (
        warehouse.ingestion_log.read().filter(was_merged).select("file_path", "dataset")
    )


def _was_read() -> Column:
    """Return a predicate matching files that were read by the run that logged them."""
    return ~F.col("already_merged") & F.col("problem").isNull()
