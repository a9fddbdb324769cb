"""Turn Bronze text into Silver rows, and account for the rows that don't make it.

Each field has one rule, and a row is valid when the rules accept all its fields. Silver, the
quarantine, the checks and the streams all use these rules, so they can't disagree.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, ORDERS, Feed, get_canonical_feed
from shopstrata.functions.dates import parse_date
from shopstrata.functions.numbers import (
    is_valid_price,
    is_valid_quantity,
    parse_number,
    parse_quantity,
)
from shopstrata.functions.text import (
    is_blank,
    is_non_empty,
    is_valid_status,
    normalize_whitespace,
    normalize_status,
)
from shopstrata.operators.relational import (
    select_without_pushdown,
    deduplicate_by_key,
    quote_identifier,
)


class FieldRule(NamedTuple):
    """How a raw column becomes its clean value, and which clean values Silver accepts."""

    clean: Callable[[str], Column]
    accepts: Callable[[Column], Column]


FIELD_RULES = {
    "customer_id": FieldRule(F.trim, is_non_empty),
    "name": FieldRule(normalize_whitespace, is_non_empty),
    "city": FieldRule(normalize_whitespace, is_non_empty),
    "order_id": FieldRule(F.trim, is_non_empty),
    "order_date": FieldRule(parse_date, F.isnotnull),
    "status": FieldRule(normalize_status, is_valid_status),
    "product": FieldRule(F.trim, is_non_empty),
    "quantity": FieldRule(parse_quantity, is_valid_quantity),
    "price": FieldRule(parse_number, is_valid_price),
}

# An order may hold the same product on two lines, so order items keep their repeats.
DEDUPLICATED_FEEDS = (CUSTOMERS, ORDERS)


def is_invalid(column: str) -> Column:
    """Whether a raw field is null or has a value that its rule doesn't accept."""
    rule = FIELD_RULES[column]
    return ~rule.accepts(rule.clean(column)).eqNullSafe(True)


def failed_column(feed: Feed) -> Column:
    """The name of a raw row's first invalid field, or null if the row is valid."""
    return F.coalesce(
        *(F.when(is_invalid(column), column) for column in _columns_with_rules(feed))
    )


def clean_fields(feed: Feed) -> list[Column]:
    """The feed's columns with their clean values. Those without a rule stay as they are."""
    ruled = _columns_with_rules(feed)
    return [
        (
            FIELD_RULES[name].clean(name).alias(name)
            if name in ruled
            else F.col(quote_identifier(name))
        )
        for name in feed.columns
    ]


def passes_field_rules(feed: Feed) -> Column:
    """Whether the rules accept all of a row's `clean_fields`."""
    accepted = (
        FIELD_RULES[name].accepts(F.col(name)) for name in _columns_with_rules(feed)
    )
    return reduce(and_, accepted, F.lit(True))


def get_valid_rows(bronze: DataFrame, feed: Feed, *carried: Column | str) -> DataFrame:
    """Every valid row, cleaned, with any `carried` columns. Repeated keys stay."""
    return select_without_pushdown(bronze, *clean_fields(feed), *carried).filter(
        passes_field_rules(feed)
    )


def to_silver(bronze: DataFrame, feed: Feed) -> DataFrame:
    """The feed's Silver rows. Of a customer's or an order's valid rows, the least is kept.

    Columns that a caller has added to a feed are carried along unchanged, and only break ties.
    """
    if feed not in DEDUPLICATED_FEEDS:
        return get_valid_rows(bronze, feed)
    standard = get_canonical_feed(feed)
    return deduplicate_by_key(
        get_valid_rows(bronze, standard.with_columns(feed.columns)), standard.key
    )


def get_rejected_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Every invalid row, unchanged, with its `failed_column` and the `reason` it failed."""
    judged = select_without_pushdown(
        bronze, *bronze.columns, failed_column(feed).alias("failed_column")
    )
    failed = F.col("failed_column")
    value = F.coalesce(
        *(F.when(failed == name, F.col(name)) for name in _columns_with_rules(feed))
    )
    reason = (
        F.when(value.isNull(), "MISSING")
        .when(is_blank(value), "BLANK")
        .otherwise("INVALID")
    )
    return judged.filter(failed.isNotNull()).withColumn("reason", reason)


def reconcile_row_counts(bronze: DataFrame, feed: Feed) -> DataFrame:
    """One row that splits the Bronze rows into rejected, duplicate and Silver rows."""
    valid_id = F.when(failed_column(feed).isNull(), F.trim(feed.key[0]))
    valid = F.count("id")
    kept = F.count_distinct("id") if feed in DEDUPLICATED_FEEDS else valid
    return bronze.select(valid_id.alias("id")).agg(
        F.lit(feed.name).alias("dataset"),
        F.count("*").alias("bronze_rows"),
        (F.count("*") - valid).alias("rejected_rows"),
        (valid - kept).alias("duplicate_rows"),
        kept.alias("silver_rows"),
    )


def _columns_with_rules(feed: Feed) -> list[str]:
    return [
        column for column in get_canonical_feed(feed).columns if column in FIELD_RULES
    ]
