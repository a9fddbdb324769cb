"""The 21 data quality checks and the quality gate based on their results."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, Feed
from shopstrata.functions.dates import date_or_today
from shopstrata.functions.text import is_valid_status, normalize_status
from shopstrata.operators.check_suite import (
    FAIL,
    PASS,
    Check,
    CheckSuite,
    DerivedTable,
    ForeignKeyCheck,
    RowCheck,
    UniqueCheck,
)
from shopstrata.operators.cleaning import (
    clean_fields,
    passes_field_rules,
    is_invalid,
    to_silver,
)

# The `dataset` under which each table's checks are reported.
BRONZE_DATASETS = {
    CUSTOMERS: "Bronze Customers",
    ORDERS: "Bronze Orders",
    ORDER_ITEMS: "Bronze Order Items",
}
SILVER_DATASETS = {
    CUSTOMERS: "Silver Customers",
    ORDERS: "Silver Orders",
    ORDER_ITEMS: "Silver Order Items",
}
REFERENTIAL_INTEGRITY = "Referential Integrity"

RESULT_COLUMNS = ("dataset", "check", "failed_records", "status")


class QualityGateError(RuntimeError):
    """Raised when failed checks block publishing to Gold. `failures` holds their result rows."""

    def __init__(self, failures: Sequence[Row]):
        details = "; ".join(
            f"{row.dataset}: {row.check} ({row.failed_records})" for row in failures
        )
        super().__init__(f"{len(failures)} quality checks failed: {details}")
        self.failures = failures


def build_bronze_checks() -> list[Check]:
    """Build the 13 Bronze checks. Blanks pass the null checks, and nulls pass the status check."""
    customers, orders, items = BRONZE_DATASETS.values()

    def build_null_checks(dataset: str, *columns: str) -> list[Check]:
        return [
            RowCheck(dataset, f"NULL {column}", F.isnull(column)) for column in columns
        ]

    return [
        *build_null_checks(customers, "customer_id", "name", "city"),
        UniqueCheck(customers, "Duplicate customer_id", "customer_id"),
        *build_null_checks(orders, "order_id", "customer_id", "order_date"),
        UniqueCheck(orders, "Duplicate order_id", "order_id"),
        RowCheck(
            orders, "Invalid status", ~is_valid_status(normalize_status("status"))
        ),
        *build_null_checks(items, "order_id", "product"),
        RowCheck(items, "Invalid quantity", is_invalid("quantity")),
        RowCheck(items, "Invalid price", is_invalid("price")),
    ]


def build_silver_checks(as_of: date | None = None) -> list[Check]:
    """Build the six Silver checks and the two referential integrity checks.

    Cleaning doesn't remove future dates or orphaned keys. The other five checks guard against bugs
    in cleaning, so they don't reuse its rules.
    """
    customers, orders, items = SILVER_DATASETS.values()
    return [
        UniqueCheck(customers, "Duplicate customer_id", "customer_id"),
        UniqueCheck(orders, "Duplicate order_id", "order_id"),
        RowCheck(
            orders, "Future order date", F.col("order_date") > date_or_today(as_of)
        ),
        RowCheck(orders, "Invalid status", ~is_valid_status(F.col("status"))),
        RowCheck(
            items, "Invalid quantity", F.expr("quantity IS NULL OR quantity <= 0")
        ),
        RowCheck(items, "Invalid price", F.expr("price IS NULL OR price < 0")),
        ForeignKeyCheck(
            REFERENTIAL_INTEGRITY,
            "Orders with unknown customer_id",
            "customer_id",
            orders,
            customers,
        ),
        ForeignKeyCheck(
            REFERENTIAL_INTEGRITY,
            "Items with unknown order_id",
            "order_id",
            items,
            orders,
        ),
    ]


def key_by_dataset(
    tables: Mapping[Feed, DataFrame], dataset_names: Mapping[Feed, str]
) -> dict[str, DataFrame]:
    """Key the tables by their dataset names from `BRONZE_DATASETS` or `SILVER_DATASETS`."""
    return {dataset_names[feed]: df for feed, df in tables.items()}


def check_bronze(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Evaluate the 13 Bronze checks."""
    return CheckSuite(build_bronze_checks()).evaluate(
        key_by_dataset(bronze, BRONZE_DATASETS)
    )


def check_silver(
    silver: Mapping[Feed, DataFrame], as_of: date | None = None
) -> DataFrame:
    """Evaluate the six Silver checks and the two referential integrity checks."""
    return CheckSuite(build_silver_checks(as_of)).evaluate(
        key_by_dataset(silver, SILVER_DATASETS)
    )


def check_all(
    bronze: Mapping[Feed, DataFrame],
    silver: Mapping[Feed, DataFrame],
    as_of: date | None = None,
) -> DataFrame:
    """Evaluate all 21 checks and add a `checked_at` timestamp."""
    suite = CheckSuite(build_bronze_checks() + build_silver_checks(as_of))
    results = suite.evaluate(
        key_by_dataset(bronze, BRONZE_DATASETS)
        | key_by_dataset(silver, SILVER_DATASETS)
    )
    return results.withColumn("checked_at", F.current_timestamp())


def check_from_bronze(
    bronze: Mapping[Feed, DataFrame], as_of: date | None = None
) -> DataFrame:
    """Run `check_all` without stored Silver tables. Order items are cleaned and checked in one scan."""
    silver_items = DerivedTable(
        BRONZE_DATASETS[ORDER_ITEMS],
        clean_fields(ORDER_ITEMS),
        passes_field_rules(ORDER_ITEMS),
    )
    silver = {feed: to_silver(bronze[feed], feed) for feed in (CUSTOMERS, ORDERS)}
    return check_all(bronze, {**silver, ORDER_ITEMS: silver_items}, as_of)


def check_each_delivery(deliveries: Mapping[Feed, DataFrame]) -> DataFrame:
    """Evaluate the 13 Bronze checks separately for each batch date, including failure rates."""
    suite = CheckSuite(build_bronze_checks(), count_rows=True)
    results = suite.evaluate(
        key_by_dataset(deliveries, BRONZE_DATASETS), per=["batch_date"]
    )
    failure_rate = F.try_divide("failed_records", "checked_rows").alias("failure_rate")
    return results.select(*results.drop("status").columns, failure_rate, "status")


def add_report_position(results: DataFrame) -> DataFrame:
    """Add each result's `position` in the report: passed checks first, then by dataset and check."""
    # An unpartitioned window is safe here because there is only one row per check.
    report_window = Window.orderBy(F.col("status") == FAIL, "dataset", "check")
    return results.select(
        *RESULT_COLUMNS, F.row_number().over(report_window).alias("position")
    )


def failures(results: DataFrame) -> DataFrame:
    """Return the results of the checks that failed."""
    return results.filter(F.col("status") == FAIL)


def summarize_gate(results: DataFrame) -> DataFrame:
    """Return a single row with the quality gate status and the checks that block it."""
    is_failed = F.col("status") == FAIL
    failed_checks = F.sort_array(
        F.collect_list(F.when(is_failed, F.struct("dataset", "check")))
    )
    labels = F.transform(
        failed_checks, lambda x: F.concat_ws(": ", x["dataset"], x["check"])
    )
    return results.agg(
        F.when(F.count_if(is_failed) == 0, PASS).otherwise(FAIL).alias("gate"),
        F.count("*").alias("total_checks"),
        F.count_if(is_failed).alias("failed_checks"),
        F.sum("failed_records").alias("failed_records"),
        F.array_join(labels, "; ").alias("failures"),
    )


def enforce_gate(results: DataFrame) -> None:
    """Raise `QualityGateError` unless every check passed."""
    failed_checks = sorted(failures(results).select(*RESULT_COLUMNS).collect())
    if failed_checks:
        raise QualityGateError(failed_checks)
