"""Landing area and ledger queries: file discovery, parsing and validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import csv_text, files
from shopstrata.plans.ingestion import report_files
from shopstrata.queries.inputs import LANDING_RUN_TIME, create_scratch_warehouse
from shopstrata.sources.archive import Archive
from shopstrata.sources.scratch import materialize


def new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return CSV files not yet in the ledger, numbered in path order within each feed."""
    archive = Archive(spark, sf_dir)
    csv_files = files.filter_feed_files(archive.landing_files())
    return files.add_file_position(
        files.filter_unrecorded_files(csv_files, archive.ledger())
    )


def feed_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check before a run whether each feed has CSV files and whether any are new."""
    archive = Archive(spark, sf_dir)
    return files.get_feed_states(archive.landing_files(), archive.ledger())


def appended_ledger(
    spark: SparkSession, sf_dir: str, run_time: datetime = LANDING_RUN_TIME
) -> DataFrame:
    """Record new files as processed at `run_time` and return the updated ledger."""
    archive = Archive(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.create_if_missing()
    warehouse.ledger.append(archive.ledger())
    warehouse.ledger.record_new(
        files.filter_feed_files(archive.landing_files()), run_time
    )
    return warehouse.ledger.read()


def ledger_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which files are pending, missing, recorded twice or modified after ingestion."""
    archive = Archive(spark, sf_dir)
    return files.reconcile_ledger(archive.landing_files(), archive.ledger())


def new_file_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse new files into their feeds' columns by position, tolerating malformed lines."""
    return csv_text.parse_rows_by_position(_unrecorded_files(spark, sf_dir))


def new_file_rows_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse new files, mapping columns by each file's header, and log rejected files."""
    new_files_df = _unrecorded_files(spark, sf_dir)
    checked_df = csv_text.with_headers(new_files_df).withColumn(
        "problem", csv_text.header_error()
    )
    report_files(
        materialize(checked_df.select("file_path", "dataset", "problem"), "screened")
    )
    return csv_text.parse_rows_by_header(new_files_df)


def duplicate_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that duplicate another file's rows but look new to the ledger by name."""
    archive = Archive(spark, sf_dir)
    return files.find_duplicate_files(archive.landing_files(), archive.ledger())


def header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each CSV header against its feed's column names and order."""
    return csv_text.check_headers(
        files.filter_feed_files(Archive(spark, sf_dir).landing_files())
    )


def malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines in new files that permissive parsing silently pads or truncates."""
    return csv_text.find_malformed_lines(_unrecorded_files(spark, sf_dir))


def _unrecorded_files(spark: SparkSession, folder: str) -> DataFrame:
    archive = Archive(spark, folder)
    return files.new_files(archive.landing_files(), archive.ledger())
