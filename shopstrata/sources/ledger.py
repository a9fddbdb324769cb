"""Ledger of processed files, used to prevent duplicate ingestion."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from shopstrata.functions.dates import timestamp_or_now
from shopstrata.operators.files import filter_unrecorded_files
from shopstrata.sources.tables import Table

LEDGER_SCHEMA = "file_path string, dataset string, processed_at timestamp"
# One row per run for each unrecorded file it discovered. Files with a `problem` were not read.
INGESTION_LOG_SCHEMA = (
    "run_id int, found_at timestamp, file_path string, dataset string, already_merged boolean, "
    "header array<string>, problem string"
)


class Ledger(Table):
    """An append-only table with one row for each time a run recorded a file."""

    def record(
        self, files_df: DataFrame, processed_at: datetime | None = None, **notes: Any
    ) -> None:
        """Append one row per file. `processed_at` defaults to the current time."""
        self.create_if_missing(LEDGER_SCHEMA)
        self.append(
            files_df.withColumn("processed_at", timestamp_or_now(processed_at)), **notes
        )

    def record_new(
        self, files_df: DataFrame, processed_at: datetime | None = None
    ) -> None:
        """Record files that aren't in the ledger yet, skipping the append if there are none."""
        self.create_if_missing(LEDGER_SCHEMA)
        new_files_df = filter_unrecorded_files(files_df, self.read())
        if not new_files_df.isEmpty():
            self.record(new_files_df, processed_at)
