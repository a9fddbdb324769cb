"""General-purpose joins and aggregations that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a Spark identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the first when sorted by the non-key columns, in column order.

    Unlike `dropDuplicates`, this is deterministic regardless of input order. It is an aggregation,
    so each task shuffles only one row per key, and it also works on streaming DataFrames.
    """
    value_cols = [
        quote_identifier(column) for column in df.columns if column not in key
    ]
    deduplicated = df.groupBy(*key).agg(F.min(F.struct(*value_cols)).alias("least"))
    return deduplicated.select(*key, "least.*")


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle. A lookup table just aggregated by the join key would skip its shuffle, leaving all
    rows of the hot key in one task. Recomputing its key forces Spark to shuffle it again.

    Grouping the result by the same key also prevents the split, unless `mask_partitioning` is
    applied first.
    """
    return df.join(mask_partitioning(lookup, join_key), list(join_key), how)


def mask_partitioning(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows, hiding from the optimizer that they are partitioned by `key`."""
    return df.withColumns({column: F.least(column, column) for column in key})


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns while blocking predicate pushdown, so later filters don't recompute them.

    Spark pushes a filter below a projection by inlining the projection's expressions, which
    parses every field several times. It doesn't push such a filter below a generator.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
