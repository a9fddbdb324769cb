"""Match files in the landing area to feeds and reconcile them with the ingestion ledger."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import FEEDS, Feed
from shopstrata.functions.text import anchor_pattern
from shopstrata.operators.csv_text import compute_file_digests
from shopstrata.operators.ranking import with_rank_counts
from shopstrata.operators.relational import join_lookup
from shopstrata.sources.scratch import materialize

FEED_NAMES = [feed.name for feed in FEEDS]
CSV_IN_TOP_FOLDER = anchor_pattern(r"[^/]*+/[^/]*\.(?i:csv)")


def filter_feed_files(
    landing_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the .csv files directly inside a feed's folder, with their `dataset`."""
    return landing_df.filter(_is_feed_file(feeds)).withColumn("dataset", _top_folder())


def filter_unrecorded_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return files whose exact path is not in the ledger. Content and timestamps are ignored."""
    return files_df.join(
        ledger_df.select("file_path").distinct(), "file_path", "left_anti"
    )


def new_files(landing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the feeds' CSV files that are not yet in the ledger, with their content.

    Only paths are joined to the ledger. The new paths are materialized so that Spark knows when
    they are small enough to broadcast, which avoids shuffling file content.
    """
    csv_files_df = filter_feed_files(landing_df)
    new_paths_df = materialize(
        filter_unrecorded_files(csv_files_df.select("file_path"), ledger_df),
        "new-paths",
    )
    return csv_files_df.join(new_paths_df, "file_path", "left_semi")


def find_duplicate_files(landing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return files with the same rows as another file in their feed, given as `original_path`.

    The original is chosen by preferring recorded files, then the oldest, then the first by path.
    Files without data rows are never considered duplicates.
    """
    digests_df = compute_file_digests(filter_feed_files(landing_df)).join(
        _get_recorded_paths(ledger_df), "file_path", "left"
    )
    files_df = materialize(digests_df.fillna({"recorded": False}), "digests").filter(
        "row_count > 0"
    )
    precedence = F.struct(~F.col("recorded"), "modified_at", "file_path")
    originals_df = files_df.groupBy("dataset", "digest").agg(
        F.min_by("file_path", precedence).alias("original_path")
    )
    duplicates_df = join_lookup(files_df, originals_df, ["dataset", "digest"]).filter(
        "file_path <> original_path"
    )
    return duplicates_df.select(
        "file_path", "dataset", "original_path", "row_count", "recorded"
    )


def add_file_position(files_df: DataFrame) -> DataFrame:
    """Return each file with its 1-based `position` within its feed, ordered by path."""
    ranked_df = with_rank_counts(
        files_df.select("file_path", "dataset"), F.col("file_path"), ["dataset"]
    )
    return ranked_df.select(
        "file_path", "dataset", (F.col("rows_before") + 1).alias("position")
    )


def get_feed_states(landing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each feed's CSV, new and ignored file counts and state: MISSING, PENDING or UP_TO_DATE."""
    files_df = (
        landing_df.filter(
            F.col("file_path").contains("/") & _top_folder().isin(FEED_NAMES)
        )
        .join(_get_recorded_paths(ledger_df), "file_path", "left")
        .select(
            _top_folder().alias("dataset"), _is_feed_file().alias("is_csv"), "recorded"
        )
    )
    all_feeds_df = landing_df.sparkSession.tvf.explode(F.lit(FEED_NAMES)).toDF(
        "dataset"
    )
    counts_df = (
        files_df.unionByName(all_feeds_df, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.count_if("is_csv").alias("csv_files"),
            F.count_if(F.col("is_csv") & F.col("recorded").isNull()).alias("new_files"),
            F.count_if(~F.col("is_csv")).alias("ignored_files"),
        )
    )
    state = (
        F.when(F.col("csv_files") == 0, "MISSING")
        .when(F.col("new_files") == 0, "UP_TO_DATE")
        .otherwise("PENDING")
    )
    return counts_df.withColumn("state", state)


def reconcile_ledger(landing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each path's ledger row count and state: NEW, GONE, CHANGED since processing or PROCESSED."""
    recorded_df = ledger_df.groupBy("file_path").agg(
        F.count("*").alias("ledger_rows"), F.max("processed_at").alias("processed_at")
    )
    paths_df = landing_df.join(recorded_df, "file_path", "full")
    is_recorded = F.col("ledger_rows").isNotNull()
    state = (
        F.when(~is_recorded, "NEW")
        .when(F.col("modified_at").isNull(), "GONE")
        .when(F.col("modified_at") > F.col("processed_at"), "CHANGED")
        .otherwise("PROCESSED")
    )
    return paths_df.filter(is_recorded | _is_feed_file()).select(
        "file_path",
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        state.alias("state"),
    )


def _get_recorded_paths(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.select("file_path").distinct().withColumn("recorded", F.lit(True))


def _is_feed_file(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Match feed CSV files. The folder is matched by prefix, which Spark pushes down to the scan."""
    path = F.col("file_path")
    in_feed_folder = reduce(or_, (path.startswith(f"{feed.name}/") for feed in feeds))
    return in_feed_folder & path.rlike(CSV_IN_TOP_FOLDER)


def _top_folder() -> Column:
    return F.substring_index("file_path", "/", 1)
