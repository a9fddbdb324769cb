"""A feed's Bronze table, created by the initial load and upserted by later loads.

The table is a list of Parquet folders, each holding one key range of one load. A merge finds
matches using only the key columns, rewrites only the folders that contain an updated key, and
appends inserted rows as new folders. Keys that are never redelivered, such as those of closed
orders, are therefore never rewritten. For large tables, joins shuffle only the candidate rows.
"""

import logging
import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import Feed
from shopstrata.operators import merge
from shopstrata.operators.merge import CONFLICT, INSERT, UPDATE
from shopstrata.operators.relational import quote_identifier, union_all
from shopstrata.operators.sieve import (
    exceeds_bloom_capacity,
    intersect_key_hashes,
    sift,
    should_use_bloom_filter,
)
from shopstrata.sizing import TASK_BYTES, bounded_tasks
from shopstrata.sources.locations import Location
from shopstrata.sources.tables import MAX_FOLDERS, Table, Version

log = logging.getLogger(__name__)

# Data of n times this size is partitioned into sqrt(n) key ranges: about 500 for a terabyte.
RANGE_UNIT_BYTES = 2**22
# Lower bound on estimated row size: even highly compressed rows must be sorted and rewritten.
MIN_ROW_BYTES = 8
# Each write task sorts its rows twice: by key, then by partition folder.
TARGET_FILE_BYTES = TASK_BYTES // 2
# Repartition rewritten ranges once their file count exceeds this multiple of the target count.
MAX_SCATTER = 16
RANGE_FOLDER = "/_range="


class MixedTrackingError(RuntimeError):
    """The table uses a different file tracking mode, so all its files would be ingested again."""


@dataclass(frozen=True)
class LoadResult:
    """Metrics for one load, published with the `version` it created."""

    version: str | None = None
    follows: str | None = None
    new_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0  # counts target rows; one source row may update several
    conflict_rows: int = 0
    applied: list[str] = field(
        default_factory=list
    )  # folders holding the inserts and updates


class BronzeTable(Table):
    """A feed's raw string data, stored alongside the conflict rows that loads rejected."""

    def __init__(self, location: Location, feed: Feed, view: str | None = None):
        super().__init__(location, view)
        self.feed = feed

    @property
    def layout(self) -> Feed:
        """The feed definition, including any columns added by schema evolution."""
        version = self.current()
        return self.feed.with_columns(version.schema.names if version else ())

    def load(
        self,
        batch_df: DataFrame,
        strict: bool = False,
        further_columns: Iterable[str] = (),
        run_id: int | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Load a batch, evaluating it only once, and return the table's contents.

        If the table doesn't exist, it is created from the batch as is, including duplicates.
        Otherwise the batch is merged. Conflict rows are stored separately under `run_id`. In
        `strict` mode they raise `MergeConflictError` instead and the table is left unchanged.

        Any `further_columns` are added to the schema. Missing columns are filled with null.
        """
        name = self._next_name()
        feed = self.layout.with_columns(further_columns)
        folder = f"{name}/delivered"
        aligned_df = batch_df.select(*_fields(batch_df, feed))
        source_df = self._stored(_cluster_by_key_suffix(aligned_df, feed), folder)
        if not self.exists():
            row_count = source_df.count()
            folders = self._in_ranges_if_large(feed, folder)
            self._publish_load(
                LoadResult(name, None, row_count, row_count), feed, folders, [], notes
            )
        elif source_df.isEmpty():
            current = self._require_current()
            self._publish_load(
                LoadResult(name, current.name), feed, current.folders, [], notes
            )
        else:
            keys_df = self._candidate_keys(source_df, name)
            candidates_df, inserts_df = sift(source_df, keys_df.select(*feed.key))
            if strict:
                with bounded_tasks(keys_df, source_df):
                    merge.refuse_conflicts(keys_df, candidates_df, feed)
            classified_df = merge.with_actions(
                candidates_df, self._matches(keys_df, candidates_df), feed
            )
            actions_df = union_all(
                [classified_df, inserts_df.withColumn("_action", F.lit(INSERT))]
            )
            self._apply(actions_df, feed, name, run_id, notes)
        return self.read()

    def load_in_turn(
        self,
        batches_df: DataFrame,
        sequence_col: Column,
        run_id: int | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Load several batches in one step, as if merged one by one in `sequence_col` order.

        Rows with a null sequence value are stored as conflicts and not merged.
        """
        name, feed = self._next_name(), self.layout
        aligned_df = batches_df.select(
            *_fields(batches_df, feed), sequence_col.alias("_turn")
        )
        source_df = self._stored(
            _cluster_by_key_suffix(aligned_df, feed), f"{name}/delivered"
        )
        sequenced_df = source_df.filter(F.col("_turn").isNotNull())
        rejected_df = source_df.filter(F.col("_turn").isNull()).withColumn(
            "_action", F.lit(CONFLICT)
        )
        matched_df = self._matches(
            self._candidate_keys(sequenced_df, name), sequenced_df
        )
        actions_df = merge.with_sequential_actions(
            sequenced_df, matched_df, feed, "_turn"
        )
        self._apply(union_all([actions_df, rejected_df]), feed, name, run_id, notes)
        return self.read()

    def require_tracking(self, mode: str) -> None:
        """Raise `MixedTrackingError` if earlier loads recorded a different `tracked_by` mode."""
        existing_mode = self.note("tracked_by", mode)
        if existing_mode != mode:
            raise MixedTrackingError(
                f"{self.name} tracks its files by {existing_mode}, not by {mode}"
            )

    def last_load(self) -> LoadResult:
        """Return the current version's load result, or an empty result if no load created it."""
        version = self.current()
        load = LoadResult(**version.notes.get("load", {})) if version else LoadResult()
        return load if version and load.version == version.name else LoadResult()

    def changes_since(self, version: str | None) -> DataFrame | None:
        """Return the source rows applied as inserts or updates since `version`.

        Changes are only known for the current and previous versions; return None for any other.
        """
        load = self.last_load()
        if version == self._require_current().name:
            return self._scan(self.feed.schema, [])
        if version and version == load.follows:
            return self._scan(self.feed.schema, load.applied)
        return None

    def conflicts(self) -> DataFrame:
        """Return the conflict rows from all loads, each with its load's `_run_id`."""
        version = self.current()
        schema = self.layout.schema.add("_run_id", "integer")
        return self._scan(schema, version.attached if version else [])

    def row_count(self) -> int:
        """Return the row count, or 0 for a missing table. Loads record it to avoid a scan."""
        if self.last_load().version:
            return self.note("rows")
        return self.read().count() if self.exists() else 0

    def _stored(self, rows: DataFrame, folder: str) -> DataFrame:
        self._write(rows, folder)
        return self._scan(rows.schema, [folder])

    def _candidate_keys(self, source_df: DataFrame, name: str) -> DataFrame:
        """Return the key and `_file` of every target row that may match the source."""
        version = self.current()
        target_df = self._scan(self.feed.schema, version.folders if version else [])
        keys_df = target_df.select(
            *self.feed.key, F.col("_metadata.file_path").alias("_file")
        )
        if not should_use_bloom_filter(keys_df):
            return keys_df
        if exceeds_bloom_capacity(source_df):
            key_hash = F.xxhash64(*map(quote_identifier, self.feed.key))
            shared_hashes_df = self._stored(
                intersect_key_hashes(keys_df, source_df, key_hash), f"{name}/shared"
            )
            candidates_df, _ = sift(keys_df, shared_hashes_df, [key_hash])
        else:
            candidates_df, _ = sift(keys_df, source_df.select(*self.feed.key))
        return self._stored(candidates_df.hint("rebalance"), f"{name}/candidates")

    def _matches(self, keys_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the source's `matched_keys`, each with the `_folders` that contain it."""
        folder = F.regexp_extract("_file", r".*/(v\d+/.+)/", 1)
        folders = F.collect_set(folder).alias("_folders")
        return merge.matched_keys(keys_df, source_df, self.feed, folders)

    def _apply(
        self,
        actions_df: DataFrame,
        feed: Feed,
        name: str,
        run_id: int | None,
        notes: Mapping,
    ) -> None:
        """Write the source rows partitioned by action, rewrite affected folders, and publish."""
        actions_df = actions_df.withColumn("_run_id", F.lit(run_id).cast("int"))
        action_folders = self._write_split(actions_df, f"{name}/actions", "_action")
        counts, updated_rows, affected_folders = self._summarize(
            actions_df, action_folders
        )

        current = self.current()
        folders = current.folders if current else []
        # Every load adds a folder, so compact the small ones periodically.
        small_folders = _unpartitioned_folders(folders)
        affected_folders |= (
            small_folders if len(small_folders) >= MAX_FOLDERS else set()
        )
        output_folders = [
            folder for folder in folders if folder not in affected_folders
        ]
        if affected_folders:
            updates_df = self._scan(
                feed.schema, _select_by_actions(action_folders, UPDATE)
            )
            output_folders += self._rewrite(
                sorted(affected_folders), updates_df, feed, f"{name}/updated"
            )
        for folder in _select_by_actions(action_folders, INSERT):
            output_folders += self._in_ranges_if_large(feed, folder)

        load = LoadResult(
            version=name,
            follows=current and current.name,
            new_rows=sum(counts.values()),
            inserted_rows=counts.get(INSERT, 0),
            updated_rows=updated_rows,
            conflict_rows=counts.get(CONFLICT, 0),
            applied=_select_by_actions(action_folders, INSERT, UPDATE),
        )
        self._publish_load(
            load,
            feed,
            output_folders,
            _select_by_actions(action_folders, CONFLICT),
            notes,
        )
        if load.conflict_rows:
            log.warning("%d rows of %s were set aside", load.conflict_rows, feed.name)

    def _summarize(
        self, actions_df: DataFrame, action_folders: Mapping[str, str]
    ) -> tuple[dict[str, int], int, set[str]]:
        """Return source row counts by action, the updated row count, and the affected folders."""
        written_df = self._scan(
            actions_df.drop("_action").schema, action_folders.values()
        )
        action = F.substring_index(
            F.substring_index("_metadata.file_path", "=", -1), "/", 1
        )
        # Each key is in one folder or a few adjacent ones, so there are few groups to collect.
        grouped_df = written_df.groupBy(action, "_folders").agg(
            F.count("*"), F.sum("_stored_rows")
        )
        counts = dict.fromkeys(action_folders, 0)
        updated_rows = 0
        affected_folders = set()
        for action, folders, source_count, target_count in grouped_df.collect():
            counts[action] += source_count
            if action == UPDATE:
                updated_rows += target_count
                affected_folders.update(folders)
        return counts, updated_rows, affected_folders

    def _rewrite(
        self, folders: list[str], updates_df: DataFrame, feed: Feed, output_folder: str
    ) -> list[str]:
        """Rewrite folders with updates applied, preserving ranges and compacting small folders."""
        target_df = self._scan(feed.schema, folders)
        size = self._bytes(folders)
        num_ranges = _range_count(size)
        if num_ranges == 1 or len(
            target_df.inputFiles()
        ) > MAX_SCATTER * num_ranges * _files_per_range(size):
            return self._write_ranges(
                merge.apply_updates(target_df, updates_df, feed), size, output_folder
            )

        # Filter directly on the scan so that neither branch processes the other's rows.
        candidates_df, unmatched_df = (
            branch_df.withColumn("_range", _range_folder_hash()).drop("_metadata")
            for branch_df in sift(
                target_df.select("*", "_metadata"), updates_df.select(*feed.key)
            )
        )
        updated_df = merge.apply_updates(
            candidates_df, updates_df, feed, "_range"
        ).hint("rebalance", "_range")
        return list(
            self._write_split(
                unmatched_df.unionByName(updated_df), output_folder, "_range"
            ).values()
        )

    def _in_ranges_if_large(self, feed: Feed, folder: str) -> list[str]:
        size = self._bytes([folder])
        if _range_count(size) == 1:
            return [folder]
        output_folder = f"{folder.partition('/')[0]}/inserted"
        return self._write_ranges(
            self._scan(feed.schema, [folder]), size, output_folder
        )

    def _write_ranges(self, rows: DataFrame, size: int, folder: str) -> list[str]:
        """Range-partition about `size` bytes of rows by key and write one folder per range."""
        num_ranges = _range_count(size)
        if num_ranges == 1:
            self._write(rows, folder)
            return [folder]
        files_per_range = _files_per_range(size)
        # Salt with a row hash so that a skewed key can span partitions.
        partition_cols = [
            *self.feed.key,
            F.xxhash64(*map(quote_identifier, rows.columns)),
        ]
        sorted_df = rows.repartitionByRange(
            num_ranges * files_per_range, *partition_cols
        )
        # Sorted keys compress better and improve partial aggregation before later shuffles.
        sorted_df = sorted_df.sortWithinPartitions(*self.feed.key)
        ranged_df = sorted_df.withColumn(
            "_range", F.floor(F.spark_partition_id() / files_per_range)
        )
        return list(self._write_split(ranged_df, folder, "_range").values())

    def _bytes(self, folders: Collection[str]) -> int:
        """Estimate the size of these folders in bytes, for choosing range and file counts."""
        stored_bytes = sum((self.location / folder).size() for folder in folders)
        return max(
            stored_bytes, MIN_ROW_BYTES * self._scan(self.feed.schema, folders).count()
        )

    def _publish_load(
        self,
        load: LoadResult,
        feed: Feed,
        folders: list[str],
        conflict_folders: list[str],
        notes: Mapping,
    ) -> None:
        totals = {
            "rows": self.row_count() + load.inserted_rows,
            "rows_set_aside": self.note("rows_set_aside", 0) + load.conflict_rows,
        }
        notes = {**notes, **totals, "load": asdict(load)}
        self.publish(
            Version(
                load.version, feed.schema.jsonValue(), folders, notes, conflict_folders
            )
        )


def _fields(rows: DataFrame, feed: Feed) -> list[Column]:
    existing_cols = set(rows.columns)
    null = F.lit(None).cast("string")
    return [
        F.col(quote_identifier(name)) if name in existing_cols else null.alias(name)
        for name in feed.columns
    ]


def _cluster_by_key_suffix(rows: DataFrame, feed: Feed) -> DataFrame:
    """The same rows, in each task grouped by the later columns of a composite key.

    Those recur, as a product does in many orders. A shuffle compresses only what recurs within a
    few kilobytes, so every later one shrinks. A hash is quicker to sort by than text.

    Rows with a simple key are put in its order, since neighbouring ids share most of their text.
    """
    leading_col, *suffix_cols = map(quote_identifier, feed.key)
    return rows.sortWithinPartitions(
        F.hash(*suffix_cols) if suffix_cols else leading_col
    )


def _select_by_actions(action_folders: Mapping[str, str], *actions: str) -> list[str]:
    return [action_folders[action] for action in actions if action in action_folders]


def _range_count(size: int) -> int:
    return max(math.ceil(math.sqrt(size / RANGE_UNIT_BYTES)), 1)


def _files_per_range(size: int) -> int:
    return math.ceil(size / _range_count(size) / TARGET_FILE_BYTES)


def _unpartitioned_folders(folders: Iterable[str]) -> set[str]:
    return {folder for folder in folders if RANGE_FOLDER not in folder}


def _range_folder_hash() -> Column:
    """Return a hash of each row's input folder, or 0 if the folder is not range-partitioned."""
    path = F.col("_metadata.file_path")
    folder_length = F.octet_length(path) - F.octet_length("_metadata.file_name")
    # Substring is faster on binary than on strings.
    folder = F.substring(path.cast("binary"), 1, folder_length)
    return F.when(path.contains(RANGE_FOLDER), F.crc32(folder)).otherwise(0)
