"""Upsert source batches into a target table by business key.

Keys are compared as raw strings, and a key containing a null never matches.

- An existing key that appears once in a batch is an UPDATE: all its target rows get the new values.
- An existing key that is duplicated in a batch is a CONFLICT. No source row takes precedence, so
  the target rows are unchanged and the source rows are rejected.
- Every other source row is an INSERT, including rows with duplicate or null keys.

Every join has one side with unique keys, so a key that is frequent in both source and target never
causes a join explosion. Internal columns start with an underscore to avoid feed column collisions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.feeds import Feed
from shopstrata.operators.relational import (
    join_lookup,
    quote_identifier,
    mask_partitioning,
)

INSERT = "INSERT"
UPDATE = "UPDATE"
CONFLICT = "CONFLICT"
# A multi-batch update that needs no write: it is superseded by a later one or merged into an insert.
ABSORBED = "ABSORBED"


class MergeConflictError(ValueError):
    """Raised when an atomic merge is rejected because multiple source rows match a target key."""

    def __init__(self, feed: Feed, conflict_keys: int):
        super().__init__(
            f"{conflict_keys} stored keys of {feed.name} are delivered more than once"
        )
        self.conflict_keys = conflict_keys


def merge(target: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    """Return the target table after upserting one batch."""
    updates = _build_update_candidates(batch, feed).filter(F.col("_matches") == 1)
    updated_target = join_lookup(target, updates, feed.key, "left").select(
        *_updated_fields(feed)
    )
    inserts = join_lookup(
        batch, target.select(*feed.key).distinct(), feed.key, "left_anti"
    )
    return updated_target.unionByName(
        inserts.select(*map(quote_identifier, feed.columns))
    )


def matched_keys(
    target: DataFrame, batch: DataFrame, feed: Feed, *aggregates: Column
) -> DataFrame:
    """Return each matched key's source (`_matches`) and target (`_stored_rows`) counts and aggregates."""
    return _match_stored_keys(
        _count_rows_per_key(batch, feed), target, feed, *aggregates
    )


def with_actions(batch: DataFrame, matched: DataFrame, feed: Feed) -> DataFrame:
    """Add the merge `_action` and the key's `matched_keys` columns to each source row."""
    match_count = F.col("_matches")
    action = (
        F.when(match_count == 1, UPDATE)
        .when(match_count > 1, CONFLICT)
        .otherwise(INSERT)
    )
    return join_lookup(batch, matched, feed.key, "left").withColumn("_action", action)


def with_sequential_actions(
    batches: DataFrame, matched: DataFrame, feed: Feed, sequence_col: str
) -> DataFrame:
    """Assign actions as in `with_actions`, for multiple batches applied in `sequence_col` order.

    No loop is needed: a new key keeps the rows from the first batch that contains it, and every
    key takes its final values from the last batch that contains it exactly once.
    """
    # After aggregation, a key has at most one row per batch, which bounds the window size.
    key_window = Window.partitionBy(*feed.key)
    match_count = F.col("_matches")
    sequence_if_unique = F.when(match_count == 1, F.col(sequence_col))
    in_target = F.col("_stored_rows").isNotNull()
    is_insert = ~in_target & (
        F.col(sequence_col) == F.min(sequence_col).over(key_window)
    )
    action = (
        F.when(is_insert, INSERT)
        .when(match_count > 1, CONFLICT)
        .when(
            in_target
            & (F.col(sequence_col) == F.max(sequence_if_unique).over(key_window)),
            UPDATE,
        )
        .otherwise(ABSORBED)
    )
    final_values = F.when(
        is_insert, F.max_by("_offer", sequence_if_unique).over(key_window)
    )
    matched = matched.drop("_matches")
    candidates = _build_update_candidates(batches, feed, per=[sequence_col]).join(
        matched, list(feed.key), "left"
    )
    classified = candidates.withColumns({"_action": action, "_offer": final_values})
    return join_lookup(batches, classified, [*feed.key, sequence_col], "left").select(
        *_updated_fields(feed),
        *matched.drop(*feed.key).columns,
        F.coalesce("_action", F.lit(INSERT)).alias("_action"),
    )


def apply_updates(
    target: DataFrame, updates: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    """Apply UPDATE rows to the target. `updates` must have at most one row per key."""
    new_values = updates.select(*feed.key, _attribute_struct(feed).alias("_offer"))
    return target.join(new_values, list(feed.key), "left").select(
        *_updated_fields(feed), *passthrough_cols
    )


def find_conflicting_rows(target: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    """Return the source rows a merge would reject. Only key columns are read from the target."""
    conflicts = join_lookup(
        batch, _find_conflict_keys(target, batch, feed), feed.key, "left_semi"
    )
    return conflicts.select(*map(quote_identifier, feed.columns))


def refuse_conflicts(target: DataFrame, batch: DataFrame, feed: Feed) -> None:
    """Raise `MergeConflictError` if any target key appears more than once in the batch."""
    # Most batches have no duplicate keys, in which case the target scan can be skipped.
    if _find_duplicate_keys(batch, feed).isEmpty():
        return
    if conflict_count := _find_conflict_keys(target, batch, feed).count():
        raise MergeConflictError(feed, conflict_count)


def get_latest_records(batches: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate batches into one conflict-free batch, keeping the latest record per key.

    Ties within a batch go to the row that sorts first, nulls last. All null-key rows are kept.
    """
    sort_keys = [-F.unix_date("batch_date")]
    for name in feed.attributes:
        sort_keys += [F.col(name).isNull(), F.col(name)]
    latest_records = (
        batches.filter(_has_key(feed))
        .groupBy(*feed.key)
        .agg(F.min(F.struct(*sort_keys)).alias("winner"))
        .select(*feed.key, *(f"winner.{name}" for name in feed.attributes))
    )
    return (
        batches.filter(~_has_key(feed))
        .select(*feed.columns)
        .unionByName(latest_records)
    )


def replay_deliveries(batches: DataFrame, feed: Feed) -> DataFrame:
    """Rebuild the table as if the batches were merged into an empty target, oldest first.

    Adds `first_batch_date` and `last_batch_date`, the dates of the batches that inserted and last
    wrote each row.
    """
    batch_date = F.col("batch_date")
    first_date = F.col("first_batch_date")
    date_if_unique = F.when(F.col("_matches") == 1, batch_date)
    key_history = (
        _build_update_candidates(batches, feed, per=["batch_date"])
        .groupBy(*feed.key)
        .agg(
            F.count("*").alias("deliveries"),
            F.min(batch_date).alias("first_batch_date"),
            F.max(date_if_unique).alias("last_batch_date"),
            F.max_by("_offer", date_if_unique).alias("_offer"),
        )
    )
    joined = join_lookup(
        batches, key_history.filter(F.col("deliveries") > 1), feed.key, "left"
    )
    return joined.filter(first_date.isNull() | (first_date == batch_date)).select(
        *_updated_fields(feed),
        batch_date.alias("first_batch_date"),
        F.coalesce("last_batch_date", batch_date).alias("last_batch_date"),
    )


def merge_metrics(batches: DataFrame, feed: Feed) -> DataFrame:
    """Count source, inserted, updated and conflicting rows per batch, as if merged in date order."""
    batch_date = F.col("batch_date")
    row_count = F.col("count")
    # After aggregation, a key has at most one row per batch, which bounds the window size.
    key_counts = batches.groupBy(*feed.key, batch_date).count()
    first_batch = F.min(F.struct(batch_date, row_count)).over(
        Window.partitionBy(*feed.key)
    )
    is_match = _has_key(feed) & (batch_date > F.col("first.batch_date"))

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    batch_metrics = (
        key_counts.withColumn("first", first_batch)
        .groupBy(F.lit(feed.name).alias("dataset"), batch_date)
        .agg(
            F.sum(row_count).alias("source_rows"),
            sum_if(~is_match, row_count).alias("inserted_rows"),
            sum_if(is_match & (row_count == 1), F.col("first.count")).alias(
                "updated_rows"
            ),
            sum_if(is_match & (row_count > 1), row_count).alias("conflict_rows"),
        )
    )
    cumulative_window = Window.partitionBy("dataset").orderBy(batch_date)
    return batch_metrics.withColumn(
        "table_rows", F.sum("inserted_rows").over(cumulative_window)
    )


def _has_key(feed: Feed) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in feed.key))


def _attribute_struct(feed: Feed) -> Column:
    return F.struct(*map(quote_identifier, feed.attributes))


def _count_rows_per_key(batch: DataFrame, feed: Feed) -> DataFrame:
    return (
        batch.filter(_has_key(feed))
        .groupBy(*feed.key)
        .agg(F.count("*").alias("_matches"))
    )


def _find_duplicate_keys(batch: DataFrame, feed: Feed) -> DataFrame:
    return _count_rows_per_key(batch, feed).filter(F.col("_matches") > 1)


def _find_conflict_keys(target: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    return _match_stored_keys(_find_duplicate_keys(batch, feed), target, feed)


def _match_stored_keys(
    key_counts: DataFrame, target: DataFrame, feed: Feed, *aggregates: Column
) -> DataFrame:
    matched = mask_partitioning(join_lookup(target, key_counts, feed.key), feed.key)
    return matched.groupBy(*feed.key, "_matches").agg(
        F.count("*").alias("_stored_rows"), *aggregates
    )


def _build_update_candidates(
    batch: DataFrame, feed: Feed, per: Sequence[str] = ()
) -> DataFrame:
    """Return each key's source row count and new values (`_offer`), which apply if the count is 1."""
    return (
        batch.filter(_has_key(feed))
        .groupBy(*feed.key, *per)
        .agg(
            F.count("*").alias("_matches"),
            F.min(_attribute_struct(feed)).alias("_offer"),
        )
    )


def _updated_fields(feed: Feed) -> list[Column]:
    """Return the feed's columns, taking non-key values from `_offer` when it is not null."""
    new_values = F.col("_offer")

    def resolve_column(name: str) -> Column:
        current_value = F.col(quote_identifier(name))
        if name in feed.key:
            return current_value
        return (
            F.when(new_values.isNotNull(), new_values[name])
            .otherwise(current_value)
            .alias(name)
        )

    return [resolve_column(name) for name in feed.columns]
