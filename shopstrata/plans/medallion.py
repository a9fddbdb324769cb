"""The end-to-end pipeline: new CSV files to Bronze, then Silver, the quality gate and Gold."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from operator import call
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, Feed
from shopstrata.operators import summaries
from shopstrata.operators.check_suite import FAIL, PASS
from shopstrata.operators.checks import QualityGateError, check_all, enforce_gate
from shopstrata.operators.cleaning import to_silver
from shopstrata.operators.quarantine import sort_out
from shopstrata.parallel import run_in_parallel
from shopstrata.plans import audit
from shopstrata.plans.incremental import refresh_gold, refresh_silver
from shopstrata.plans.ingestion import merge_new_files, record_merged_files
from shopstrata.plans.warehouse import Warehouse
from shopstrata.sizing import bounded_tasks
from shopstrata.sources.landing import FolderLanding, Landing, MissingFeedError
from shopstrata.sources.locations import Location
from shopstrata.sources.scratch import Workspace
from shopstrata.sources.tables import Table

log = logging.getLogger(__name__)

DEFAULT_SCHEMA = "shop"
STAGES = ("bronze", "silver", "data_quality", "gold")
SUCCESS = "SUCCESS"
FAILED = "FAILED"
BLOCKED = "BLOCKED"

QUALITY_HISTORY_SCHEMA = (
    "check_run int, run_date date, dataset string, check string, failed_records bigint, "
    "status string, checked_at timestamp"
)


class UncheckedSilverError(RuntimeError):
    """Gold was requested, but the stored quality results don't match the current Silver versions."""


@dataclass(frozen=True)
class MedallionJob:
    """Four stages that share state only through stored tables, so each can run independently.

    Attributes:
        as_of: Orders dated after this day fail the quality gate. Defaults to today.
        run_time: The timestamp recorded for ingested files. Defaults to now.
        strict: Reject a feed's new files on a merge conflict, instead of storing conflict rows.
        record_after_gold: Record files only once Gold is published, instead of after Bronze.
        quarantine: Quarantine the rows that would fail the gate and continue with the rest.
        incremental: Rewrite only the Silver and Gold rows affected by new files, where possible.
    """

    landing: Landing
    warehouse: Warehouse
    as_of: date | None = None
    run_time: datetime | None = None
    strict: bool = False
    record_after_gold: bool = False
    quarantine: bool = False
    incremental: bool = False

    def __post_init__(self) -> None:
        if self.quarantine and self.incremental:
            raise ValueError(
                "A quarantine judges every row anew, so it can't be incremental"
            )

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run the stages against the stored tables and add the run to the audit log.

        A failed quality gate raises `QualityGateError` and leaves Gold unchanged.
        """
        for stage in self._finished_stages(stages):
            log.info("Finished stage %s", stage)

    def run_and_report(self, stages: Sequence[str] = STAGES) -> dict[str, str]:
        """Like `run`, but return the status of each stage.

        A missing feed or a failed gate doesn't raise here: its stage is FAILED, later ones BLOCKED.
        """
        statuses = {}
        try:
            for stage in self._finished_stages(stages):
                statuses[stage] = SUCCESS
        except (MissingFeedError, QualityGateError) as error:
            log.warning("%s", error)
            statuses[stages[len(statuses)]] = FAILED
        return dict.fromkeys(stages, BLOCKED) | statuses

    def bronze(self) -> None:
        """Merge the new files into Bronze. Raises `MissingFeedError` if a feed has no file."""
        merge_new_files(self.landing, self.warehouse, self.strict, self.run_time)
        if not self.record_after_gold:
            record_merged_files(self.warehouse, self.run_time)

    def silver(self) -> None:
        """Build the Silver tables from Bronze, using only accepted rows in quarantine mode."""
        warehouse = self.warehouse
        accepted_dfs = self._hold_back_blocking_rows() if self.quarantine else {}

        def build_silver_table(feed: Feed) -> None:
            bronze = warehouse.bronze[feed]
            silver = warehouse.silver[feed]
            raw_df = accepted_dfs.get(feed, bronze.read())
            bronze_version = None if feed in accepted_dfs else bronze.current().name
            changes = self._changes(feed, since=silver.note("bronze_version"))
            if changes is None:
                silver.overwrite(
                    to_silver(raw_df, bronze.layout), bronze_version=bronze_version
                )
            elif bronze_version != silver.note("bronze_version"):
                refresh_silver(bronze, silver, changes, bronze_version=bronze_version)

        run_in_parallel(warehouse.spark, build_silver_table, warehouse.feeds)

    def data_quality(self) -> None:
        """Validate the stored Bronze and Silver tables, save the results, then enforce the gate."""
        warehouse = self.warehouse
        raw_tables = warehouse.accepted if self.quarantine else warehouse.bronze
        results_df = check_all(_read(raw_tables), _read(warehouse.silver), self.as_of)
        save_results_and_enforce_gate(
            warehouse, results_df, self.as_of, silver_versions=self._silver_versions()
        )

    def gold(self) -> None:
        """Publish both summaries, provided the current Silver tables passed the quality gate."""
        warehouse = self.warehouse
        silver_dfs = _read(warehouse.silver)
        if warehouse.quality_results.note("silver_versions") != self._silver_versions():
            raise UncheckedSilverError(
                "Run the data_quality stage on the current Silver first"
            )
        enforce_gate(warehouse.quality_results.read())

        validated_versions = {
            feed.name: warehouse.silver[feed].note("bronze_version") for feed in FEEDS
        }
        notes = {
            "published_on": str(self.as_of or date.today()),
            "bronze_versions": validated_versions if self.incremental else {},
        }
        if changes := self._changes_since_gold(validated_versions):
            refresh_gold(warehouse, changes, **notes)
        else:
            publish_gold(warehouse, silver_dfs, keep_totals=self.incremental, **notes)
        if self.record_after_gold:
            record_merged_files(warehouse, self.run_time)

    def _finished_stages(self, stages: Sequence[str]) -> Iterator[str]:
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}"
            )
        self.warehouse.resume()
        run_audit = audit.RunAudit(self.warehouse, self.run_time)
        outcome = audit.ERROR
        try:
            for stage in stages:
                getattr(self, stage)()
                yield stage
            outcome = (
                PASS if {"data_quality", "gold"} & set(stages) else audit.UNCHECKED
            )
        except (MissingFeedError, QualityGateError) as error:
            outcome = FAIL if isinstance(error, QualityGateError) else audit.STOPPED
            raise
        finally:
            run_audit.finish(outcome)

    def _hold_back_blocking_rows(self) -> dict[Feed, DataFrame]:
        """Overwrite the quarantine and accepted tables, and return the accepted raw rows."""
        warehouse = self.warehouse
        bronze_dfs = _read(self.warehouse.bronze)
        with bounded_tasks(*bronze_dfs.values()), Workspace("verdicts") as workspace:
            accepted_dfs, quarantined_df = sort_out(
                bronze_dfs, self.as_of, workspace.store
            )
            outputs = {
                warehouse.accepted[feed]: df for feed, df in accepted_dfs.items()
            }
            outputs[warehouse.quarantine] = quarantined_df
            run_in_parallel(
                warehouse.spark, lambda table: table.overwrite(outputs[table]), outputs
            )
        return _read(warehouse.accepted)

    def _changes(self, feed: Feed, since: str | None) -> DataFrame | None:
        """Return the changes for an incremental refresh, or None if a full rebuild is required."""
        can_refresh = self.incremental and feed in FEEDS
        return self.warehouse.bronze[feed].changes_since(since) if can_refresh else None

    def _changes_since_gold(
        self, validated_versions: Mapping[str, str]
    ) -> dict[Feed, DataFrame] | None:
        """Return the changes since Gold was published, or None if a full rebuild is required.

        An incremental refresh reads Bronze, so Bronze must still be at the validated versions.
        """
        published_versions = self.warehouse.gold_customers.note("bronze_versions", {})
        changes = {}
        for feed in FEEDS:
            changes[feed] = self._changes(feed, since=published_versions.get(feed.name))
            bronze_version = self.warehouse.bronze[feed].current()
            if (
                changes[feed] is None
                or bronze_version.name != validated_versions[feed.name]
            ):
                return None
        return changes

    def _silver_versions(self) -> list[str]:
        return [self.warehouse.silver[feed].current().name for feed in FEEDS]


def run_job(
    spark: SparkSession,
    landing_folder: str,
    table_location: str,
    as_of: date | None = None,
    catalog_schema: str | None = DEFAULT_SCHEMA,
) -> Warehouse:
    """Run the job once with its default options and return its warehouse."""
    warehouse = Warehouse(Location(spark, table_location), catalog_schema)
    MedallionJob(FolderLanding(Location(spark, landing_folder)), warehouse, as_of).run()
    return warehouse


def save_results_and_enforce_gate(
    warehouse: Warehouse, results_df: DataFrame, as_of: date | None = None, **notes: Any
) -> None:
    """Save the quality results and append them to the history before raising on a failed check."""
    saved_df = warehouse.quality_results.overwrite(results_df, **notes)
    history = warehouse.quality_history
    history.create_if_missing(QUALITY_HISTORY_SCHEMA)
    check_run = history.note("check_run", 0) + 1
    run_cols = {"check_run": F.lit(check_run), "run_date": F.lit(as_of or date.today())}
    append_history = partial(
        history.append, saved_df.withColumns(run_cols), check_run=check_run
    )
    run_in_parallel(
        warehouse.spark, call, [append_history, partial(enforce_gate, saved_df)]
    )


def publish_gold(
    warehouse: Warehouse,
    silver_dfs: Mapping[Feed, DataFrame],
    keep_totals: bool = False,
    **notes: Any,
) -> None:
    """Overwrite both Gold tables and, with `keep_totals`, the order totals that a refresh needs."""
    totals_df = summaries.order_totals(silver_dfs[ORDERS], silver_dfs[ORDER_ITEMS])
    outputs = {
        warehouse.gold_orders: summaries.order_summary(totals_df),
        warehouse.gold_customers: summaries.customer_summary(
            silver_dfs[CUSTOMERS], totals_df
        ),
        **({warehouse.order_totals: totals_df} if keep_totals else {}),
    }
    try:
        with bounded_tasks(*silver_dfs.values()):
            totals_df.persist()
            versions = run_in_parallel(
                warehouse.spark,
                lambda table: table.prepare(outputs[table], **notes),
                outputs,
            )
    finally:
        totals_df.unpersist()
    warehouse.publish_gold(versions)


def _read(tables: Mapping[Feed, Table]) -> dict[Feed, DataFrame]:
    """Read the tables of the three core feeds used by the quality checks and summaries."""
    return {feed: tables[feed].read() for feed in FEEDS}
