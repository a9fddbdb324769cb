"""Tests for the data quality checks and the quality gate."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shopstrata.feeds import FEEDS
from shopstrata.operators import checks, findings
from shopstrata.operators.check_suite import (
    CheckSuite,
    ForeignKeyCheck,
    RowCheck,
    UniqueCheck,
)
from shopstrata.operators.cleaning import to_silver
from shopstrata.operators.relational import create_dataframe
from tests.support.dirty_feeds import DIRTY_FEEDS
from tests.support.rows import assert_same_rows, create_raw_df

RESULTS_SCHEMA = "dataset string, check string, failed_records bigint, status string"
EXPECTED_FAILURE_COUNTS = {
    "Bronze Customers": {
        "NULL customer_id": 1,
        "Duplicate customer_id": 1,
        "NULL name": 1,
        "NULL city": 1,
    },
    "Bronze Orders": {
        "NULL order_id": 1,
        "Duplicate order_id": 1,
        "NULL customer_id": 1,
        "NULL order_date": 1,
        "Invalid status": 1,
    },
    "Bronze Order Items": {
        "NULL order_id": 1,
        "NULL product": 1,
        "Invalid quantity": 3,
        "Invalid price": 1,
    },
    "Silver Customers": {"Duplicate customer_id": 0},
    "Silver Orders": {
        "Duplicate order_id": 0,
        "Future order date": 1,
        "Invalid status": 0,
    },
    "Silver Order Items": {"Invalid quantity": 0, "Invalid price": 0},
    "Referential Integrity": {
        "Orders with unknown customer_id": 1,
        "Items with unknown order_id": 2,
    },
}


def test_all_21_checks_report_expected_failure_counts(spark):
    bronze = {
        feed: create_raw_df(spark, feed, rows) for feed, rows in DIRTY_FEEDS.items()
    }
    silver = {feed: to_silver(df, feed) for feed, df in bronze.items()}
    results_df = checks.check_all(bronze, silver, as_of=date(2026, 8, 15))
    expected = [
        (dataset, check, count, "FAIL" if count else "PASS")
        for dataset, counts in EXPECTED_FAILURE_COUNTS.items()
        for check, count in counts.items()
    ]
    assert results_df.dtypes[-1] == ("checked_at", "timestamp")
    assert_same_rows(results_df.drop("checked_at"), expected)


def test_silver_checks_detect_incorrectly_cleaned_rows(spark):
    tables = [
        ([("C1",), ("C1",)], "customer_id string"),
        (
            [("O1", "C2", date(2030, 1, 1), "Delivered")] * 2,
            "order_id string, customer_id string, order_date date, status string",
        ),
        (
            [("O2", 0, None), ("O2", None, -1.0)],
            "order_id string, quantity int, price double",
        ),
    ]
    silver = {
        feed: create_dataframe(spark, *table)
        for feed, table in zip(FEEDS, tables, strict=True)
    }
    results = checks.check_silver(silver, as_of=date(2029, 12, 31)).collect()
    assert [row.failed_records for row in results] == [1, 1, 2, 2, 2, 2, 1, 1]


def test_custom_check_suite_is_evaluated_per_group(spark):
    sales = [("a", 1), ("a", 1), ("a", 1), ("a", None), ("a", None), ("b", 1), ("b", 2)]
    tables = {
        "sales": create_dataframe(spark, sales, "shop string, `item no` int"),
        "stock": create_dataframe(
            spark, [("b", 1), ("b", 2), ("c", 3)], "shop string, `item no` int"
        ),
    }
    custom_checks = [
        RowCheck("sales", "shop's first item", F.col("item no") == 1),
        UniqueCheck("sales", "repeated", "item no"),
        ForeignKeyCheck("sales", "unknown", "item no", child="sales", parent="stock"),
    ]
    results_df = CheckSuite(custom_checks, count_rows=True).evaluate(
        tables, per=["shop"]
    )
    counts_by_shop = {"a": (5, [3, 2, 2]), "b": (2, [1, 0, 0]), "c": (0, [0, 0, 0])}
    expected = [
        (shop, check.name, row_count, failure_count)
        for shop, (row_count, failure_counts) in counts_by_shop.items()
        for check, failure_count in zip(custom_checks, failure_counts, strict=True)
    ]
    assert_same_rows(
        results_df.select("shop", "check", "checked_rows", "failed_records"), expected
    )


def test_future_order_cutoff_defaults_to_today(spark):
    rows = [(date.today() - timedelta(days=2),), (date.today() + timedelta(days=2),)]
    future_orders_df = findings.find_future_orders(
        create_dataframe(spark, rows, "order_date date")
    )
    assert_same_rows(future_orders_df.select("order_date"), rows[1:])


def test_quality_gate_fails_when_any_check_fails(spark):
    rows = [("A b", "x", 2, "FAIL"), ("B", "y", 0, "PASS"), ("A", "z", 3, "FAIL")]
    results_df = create_dataframe(spark, rows, RESULTS_SCHEMA)
    with pytest.raises(
        checks.QualityGateError, match=r"A: z \(3\); A b: x \(2\)"
    ) as exc_info:
        checks.enforce_gate(results_df)
    assert len(exc_info.value.failures) == 2
    assert_same_rows(
        checks.summarize_gate(results_df), [("FAIL", 3, 2, 5, "A: z; A b: x")]
    )
    positions_df = checks.add_report_position(results_df).select("check", "position")
    assert_same_rows(positions_df, [("y", 1), ("z", 2), ("x", 3)])


def test_quality_gate_passes_when_all_checks_pass(spark):
    results_df = create_dataframe(spark, [("A", "x", 0, "PASS")], RESULTS_SCHEMA)
    checks.enforce_gate(results_df)
    assert_same_rows(checks.summarize_gate(results_df), [("PASS", 1, 0, 0, "")])
