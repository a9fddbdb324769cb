"""Incrementally refresh the Silver and Gold tables after a merge.

A cleaned row depends only on the Bronze rows that share its trimmed id. Each refresh therefore
finds the ids affected by the loaded rows, recomputes them from Bronze, and writes only those rows.
The result is identical to a full rebuild.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, Feed
from shopstrata.functions.dates import truncate_to_month
from shopstrata.operators import summaries
from shopstrata.operators.cleaning import to_silver
from shopstrata.operators.merge import merge
from shopstrata.operators.relational import union_all
from shopstrata.operators.sieve import sift, split_by_ids
from shopstrata.parallel import run_in_parallel
from shopstrata.plans.bronze import BronzeTable
from shopstrata.plans.warehouse import Warehouse
from shopstrata.sizing import bounded_tasks
from shopstrata.sources.scratch import Workspace, materialize
from shopstrata.sources.tables import KeyedTable, MonthlyTable

ORDER_FEEDS = (ORDERS, ORDER_ITEMS)


def order_totals(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute order totals from raw Bronze rows."""
    return summaries.order_totals(
        *(to_silver(bronze_dfs[feed], feed) for feed in ORDER_FEEDS)
    )


def merge_and_get_changes(bronze: BronzeTable, batch_df: DataFrame) -> DataFrame:
    """Merge a batch into an existing table and return the rows applied as inserts or updates."""
    previous_version = bronze.current().name
    bronze.load(batch_df)
    return bronze.changes_since(previous_version)


def refresh_silver(
    bronze: BronzeTable, silver: KeyedTable, changes: DataFrame, **notes: Any
) -> None:
    """Upsert or delete the Silver rows for the ids in the newly merged `changes`."""
    (key,) = silver.key
    affected_ids = _materialize_ids(key, changes)
    with Workspace("cleaned") as workspace:
        cleaned_df = workspace.store(
            to_silver(_filter_by_ids(bronze.read(), affected_ids), bronze.layout)
        )
        silver.upsert(cleaned_df, replacing=affected_ids, **notes)


def refresh_gold(
    warehouse: Warehouse, changes: Mapping[Feed, DataFrame], **notes: Any
) -> None:
    """Apply newly merged rows to the stored order totals and the existing summary tables.

    Only orders whose header or line items appear in `changes` are cleaned and aggregated again. A
    customer is affected if it appears in `changes` or is the old or new owner of such an order. Its
    metrics are aggregated from the stored totals, so a guest account's history is never recleaned.
    """
    bronze_dfs = {feed: warehouse.bronze[feed].read() for feed in changes}
    order_ids = _materialize_ids("order_id", *(changes[feed] for feed in ORDER_FEEDS))
    stored_totals_df = warehouse.order_totals.read()
    with bounded_tasks(*bronze_dfs.values()), Workspace("refreshed") as workspace:
        affected_dfs = {
            feed: _filter_by_ids(bronze_dfs[feed], order_ids) for feed in ORDER_FEEDS
        }
        new_totals_df = workspace.store(order_totals(affected_dfs))
        old_totals_df = _filter_totals_by_ids(stored_totals_df, order_ids)
        customer_ids = _materialize_ids(
            "customer_id", changes[CUSTOMERS], new_totals_df, old_totals_df
        )

        customer_orders_df = _filter_totals_by_ids(stored_totals_df, customer_ids)
        totals_df = customer_orders_df.join(
            order_ids, "order_id", "left_anti"
        ).unionByName(new_totals_df)
        customers_df = to_silver(
            _filter_by_ids(bronze_dfs[CUSTOMERS], customer_ids), CUSTOMERS
        )
        customer_summary_df = workspace.store(
            summaries.customer_summary(customers_df, totals_df)
        )
        upserts = {
            warehouse.order_totals: (new_totals_df, order_ids),
            warehouse.gold_customers: (customer_summary_df, customer_ids),
        }
        if warehouse.gold_orders.exists():
            upserts[warehouse.gold_orders] = (
                summaries.order_summary(new_totals_df),
                order_ids,
            )
        versions = run_in_parallel(
            warehouse.spark,
            lambda table: table.prepare_upsert(*upserts[table], **notes),
            upserts,
        )
    warehouse.publish_gold(versions)


def compute_order_changes(
    bronze_dfs: Mapping[Feed, DataFrame], batch_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return the `old` and `new` summary of each order that merging the batches would change."""
    order_ids = _materialize_ids("order_id", *(batch_dfs[feed] for feed in ORDER_FEEDS))

    def materialize_affected_rows(feed: Feed) -> DataFrame:
        return materialize(
            _filter_by_ids(bronze_dfs[feed].select(*feed.columns), order_ids), feed.name
        )

    before = run_in_parallel(
        order_ids.sparkSession, materialize_affected_rows, ORDER_FEEDS
    )
    after = {feed: merge(before[feed], batch_dfs[feed], feed) for feed in ORDER_FEEDS}
    old_df, new_df = (
        summaries.order_summary(order_totals(dfs)) for dfs in (before, after)
    )
    return summaries.diff_order_summaries(old_df, new_df)


def apply_order_changes(summary: MonthlyTable, changes: DataFrame) -> list[date]:
    """Rewrite the months affected by `compute_order_changes` output; return their start dates."""
    changes = materialize(changes, "order-changes")
    dates_df = changes.select(
        F.explode(F.array("old.order_date", "new.order_date")).alias("day")
    )
    months = sorted(
        row[0]
        for row in dates_df.dropna()
        .select(truncate_to_month("day"))
        .distinct()
        .collect()
    )
    if months:
        unchanged_df = summary.read_months(months).join(
            changes, "order_id", "left_anti"
        )
        changed_df = changes.filter(F.col("new").isNotNull()).select("new.*")
        summary.replace_months(unchanged_df.unionByName(changed_df), set(months))
    return months


def _materialize_ids(column: str, *dfs: DataFrame) -> DataFrame:
    """Materialize the distinct, trimmed, non-empty values of an id column.

    This lets Spark know when they are small enough to broadcast and filter Bronze without a shuffle.
    """
    ids = union_all(df.select(F.trim(column).alias(column)) for df in dfs)
    return materialize(ids.filter(F.col(column) != "").distinct(), "ids")


def _filter_by_ids(raw_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the raw rows whose trimmed id is in `ids`, as produced by `_materialize_ids`."""
    matched_df, _ = split_by_ids(raw_df, ids)
    return matched_df


def _filter_totals_by_ids(totals_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the stored totals for the order or customer ids produced by `_materialize_ids`."""
    candidates_df, _ = sift(totals_df, ids)
    return candidates_df.join(ids, ids.columns, "left_semi")
