"""Profile the values, types and formats of raw batches before cleaning."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.feeds import Feed, get_canonical_feed
from shopstrata.functions.dates import ISO_FORMAT, detect_date_format, parse_date
from shopstrata.functions.numbers import INTEGER_PATTERN, parse_number
from shopstrata.operators.relational import (
    create_dataframe,
    quote_identifier,
    union_all,
)


def profile_columns(batches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return null, blank, padded and exact distinct counts and max length for each feed column."""
    value = F.col("value")
    is_blank = F.trim(value) == ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Pre-aggregating by value gives the distinct count and evaluates each value only once.
    value_counts = (
        _unpivot_fields(batches).groupBy("dataset", "column_name", value).count()
    )
    # Add zero counts so that the columns of an empty feed still appear in the output.
    zero_counts = [
        (feed.name, column, None, 0) for feed in batches for column in feed.columns
    ]
    all_counts = value_counts.union(
        create_dataframe(
            value_counts.sparkSession, zero_counts, value_counts.schema.toDDL()
        )
    )
    return all_counts.groupBy("dataset", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_values"),
        count_rows_where(is_blank).alias("blank_values"),
        count_rows_where(~is_blank & (F.trim(value) != value)).alias("padded_values"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
    )


def profile_completeness(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count non-null and distinct values per column, and flag columns not in the canonical schema."""
    canonical_cols = [
        f"{feed.name}/{name}"
        for feed in tables
        for name in get_canonical_feed(feed).columns
    ]
    return profile_columns(tables).select(
        "dataset",
        "column_name",
        (~F.concat_ws("/", "dataset", "column_name").isin(canonical_cols)).alias(
            "is_extra"
        ),
        "row_count",
        (F.col("row_count") - F.col("null_values")).alias("filled_rows"),
        "distinct_values",
    )


def detect_schema_drift(batches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Infer column types per batch and count values incompatible with the first batch's types.

    This shows what would break if the table's schema were inferred from the initial load.
    """
    # Ordered from narrowest to widest type. String is the fallback, since it accepts any value.
    type_checks = {
        "integer": F.col("value").rlike(INTEGER_PATTERN),
        "double": F.abs(parse_number("value")) < math.inf,
        "date": ISO_FORMAT.parse(F.trim("value")).isNotNull(),
    }
    unpivoted = _unpivot_fields(batches, "batch_date")
    grouped = unpivoted.groupBy("dataset", "batch_date", "column_name")
    type_counts = grouped.agg(
        F.count("value").alias("string"),
        *(F.count_if(check).alias(dtype) for dtype, check in type_checks.items()),
    )
    non_null_count = F.col("string")
    candidate_types = [
        F.when((non_null_count > 0) & (F.col(dtype) == non_null_count), dtype)
        for dtype in type_checks
    ]
    column_window = Window.partitionBy("dataset", "column_name").orderBy("batch_date")
    inferred = type_counts.withColumn(
        "inferred_type", F.coalesce(*candidate_types, F.lit("string"))
    ).withColumn("first_type", F.first("inferred_type").over(column_window))
    compatible_counts = [
        F.when(F.col("first_type") == dtype, F.col(dtype)) for dtype in type_checks
    ]
    return inferred.select(
        "dataset",
        "batch_date",
        "column_name",
        "inferred_type",
        "first_type",
        (non_null_count - F.coalesce(*compatible_counts, non_null_count)).alias(
            "misfit_values"
        ),
    )


def profile_date_formats(bronze_orders: DataFrame) -> DataFrame:
    """Return each distinct trimmed order date string with its parsed date, format and row count."""
    date_counts = (
        bronze_orders.filter(F.col("order_date").isNotNull())
        .groupBy(F.trim("order_date").alias("date_text"))
        .agg(F.count("*").alias("row_count"))
    )
    return date_counts.select(
        "date_text",
        parse_date("date_text").alias("parsed_date"),
        detect_date_format("date_text").alias("matched_format"),
        "row_count",
    )


def _unpivot_fields(batches: Mapping[Feed, DataFrame], *id_cols: str) -> DataFrame:
    """Unpivot all feeds to long format: `dataset`, any `id_cols`, `column_name` and `value`."""

    def unpivot_feed(feed: Feed) -> DataFrame:
        labelled = batches[feed].select(
            F.lit(feed.name).alias("_feed"),
            *id_cols,
            *map(quote_identifier, feed.columns),
        )
        unpivoted = labelled.unpivot(["_feed", *id_cols], None, "column_name", "value")
        return unpivoted.withColumnRenamed("_feed", "dataset")

    return union_all(map(unpivot_feed, batches))
