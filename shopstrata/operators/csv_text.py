"""Parse and inspect CSV files stored as rows of `file_path`, `dataset` and `content`.

Each file is parsed within its partition, so file content is never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import ALL_COLUMNS, FEEDS, Feed
from shopstrata.functions import csv


def with_headers(files_df: DataFrame) -> DataFrame:
    """Add `header`: the column names in the first non-blank line, or null if there is none."""
    header_lines_df = files_df.withColumn(
        "header", csv.extract_header_line(F.col("content"))
    )
    return header_lines_df.withColumn("header", csv.parse_header_names(F.col("header")))


def header_error(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return the error code for a file's `header` (NO_HEADER or MISSING_COLUMNS), or null if valid."""
    missing_columns = F.array_except(_feed_columns(feeds), "header")
    return F.when(F.isnull("header"), "NO_HEADER").when(
        F.size(missing_columns) > 0, "MISSING_COLUMNS"
    )


def parse_data_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the 1-based `line_no`, `line` and `fields` of each non-blank line after the header."""
    content = F.col("content")
    file_cols = ["dataset", "file_path", *passthrough_cols]
    lines_df = files_df.withColumn(
        "header_index", csv.find_header_index(content)
    ).select(
        *file_cols,
        "header_index",
        F.posexplode(csv.split_lines(content)).alias("index", "line"),
    )
    line = F.col("line")
    return lines_df.filter(
        (F.col("index") > F.col("header_index")) & csv.has_text(line)
    ).select(
        *file_cols,
        (F.col("index") + 1).cast("long").alias("line_no"),
        "line",
        csv.split_fields(line).alias("fields"),
    )


def field_by_position(feed: Feed, column: str) -> Column:
    """Return the `fields` value at the column's index in the feed schema; null if empty or missing."""
    return F.nullif(F.get("fields", feed.columns.index(column)), F.lit(""))


def field_by_name(column: str) -> Column:
    """Return the `fields` value at the column's first index in `header`; null if empty or missing."""
    index = F.array_position("header", column).cast("int") - 1
    return F.nullif(F.get("fields", index), F.lit(""))


def parse_rows_by_position(files_df: DataFrame) -> DataFrame:
    """Parse the files of all feeds in one pass. Columns outside a feed's schema are null.

    Fields are mapped by position, and lines are padded or truncated to fit the schema.
    """
    return _select_all_feed_columns(parse_data_lines(files_df), field_by_position)


def parse_rows_by_header(files_df: DataFrame) -> DataFrame:
    """Like `parse_rows_by_position`, but map fields by name and skip files with a `header_error`."""
    valid_df = with_headers(files_df).filter(header_error().isNull())
    return _select_all_feed_columns(
        parse_data_lines(valid_df, "header"), lambda _, column: field_by_name(column)
    )


def count_rows_per_file(parsed_df: DataFrame) -> DataFrame:
    """Count each file's rows from `parse_rows_by_position`, and those with a null first field."""
    has_null_key = _case_by_feed(FEEDS, lambda feed: F.col(feed.columns[0]).isNull())
    return parsed_df.groupBy("file_path", "dataset").agg(
        F.count("*").alias("row_count"), F.count_if(has_null_key).alias("null_key_rows")
    )


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Replace each file's content with its `row_count` and a SHA-256 `digest` of its rows.

    Files share a digest if `parse_rows_by_position` reads the same rows from them, in any order.
    """
    content = F.col("content")
    num_columns = F.size(_feed_columns(FEEDS))
    lines = F.slice(
        csv.split_lines(content),
        csv.find_header_index(content) + 2,
        F.length(content) + 1,
    )

    def serialize_row(line: Column) -> Column:
        padded = F.concat(
            csv.split_fields(line), F.array_repeat(F.lit(""), num_columns)
        )
        # The encoding is unambiguous: fields contain no line feeds, and the field count is fixed.
        return F.array_join(F.slice(padded, 1, num_columns), "\n")

    serialized_df = files_df.withColumn(
        "rows", F.transform(F.filter(lines, csv.has_text), serialize_row)
    )
    digest = F.sha2(F.array_join(F.sort_array("rows"), "\n"), 256)
    summary_cols = {"row_count": F.size("rows").cast("long"), "digest": digest}
    return serialized_df.withColumns(summary_cols).drop("content", "rows")


def find_malformed_lines(files_df: DataFrame) -> DataFrame:
    """Return data lines with fewer (SHORT) or more (LONG) fields than their feed has columns."""
    actual_count = F.size("fields")
    expected_count = F.size(_feed_columns(FEEDS))
    return (
        parse_data_lines(files_df)
        .filter(actual_count != expected_count)
        .select(
            "file_path",
            "line_no",
            actual_count.alias("field_count"),
            F.when(actual_count < expected_count, "SHORT")
            .otherwise("LONG")
            .alias("problem"),
            "line",
        )
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Classify each file's header as OK, REORDERED or MISMATCH, or as EMPTY for an empty file.

    With positional mapping, any header that isn't OK would load values into the wrong columns.
    """
    actual_cols = F.coalesce("header", F.array())
    expected_cols = _feed_columns(FEEDS)
    unknown_cols = F.filter(
        actual_cols, lambda name: ~F.array_contains(expected_cols, name)
    )
    header_status = (
        F.when(F.size(actual_cols) == 0, "EMPTY")
        .when(actual_cols == expected_cols, "OK")
        .when(F.sort_array(actual_cols) == F.sort_array(expected_cols), "REORDERED")
        .otherwise("MISMATCH")
    )
    return with_headers(files_df).select(
        "file_path",
        "dataset",
        header_status.alias("verdict"),
        F.size(F.array_except(expected_cols, actual_cols)).alias("missing_columns"),
        F.size(unknown_cols).alias("unknown_columns"),
    )


def _select_all_feed_columns(
    lines_df: DataFrame, get_field: Callable[[Feed, str], Column]
) -> DataFrame:
    def build_column(column: str) -> Column:
        feeds = [feed for feed in FEEDS if column in feed.columns]
        return _case_by_feed(feeds, lambda feed: get_field(feed, column)).alias(column)

    return lines_df.select("dataset", "file_path", *map(build_column, ALL_COLUMNS))


def _case_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("dataset") == feed.name, build_expr(feed)) for feed in feeds)
    )


def _feed_columns(feeds: Sequence[Feed]) -> Column:
    return _case_by_feed(feeds, lambda feed: F.lit(list(feed.columns)))
