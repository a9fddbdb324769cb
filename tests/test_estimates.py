"""Test the error bounds of estimates, on inputs too large for the sketches to be exact."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopstrata.analytics import estimates
from shopstrata.queries import reports
from shopstrata.queries.sql import load_statement
from tests.support import archives
from tests.support.brute_force import trim
from tests.support.rows import assert_same_rows, run_sql


def test_active_customers_counts_returning_customers_once(spark):
    # Each month has 60,000 customers, half of whom return in the next.
    orders_df = spark.range(180_000).selectExpr(
        "add_months(DATE '2025-01-31', int(id div 60000)) AS order_date",
        "concat('C', id - 30000 * (id div 60000)) AS customer_id",
    )
    monthly_rows = sorted(estimates.estimate_active_customers(orders_df).collect())
    assert [row.order_month for row in monthly_rows] == [
        date(2025, month, 1) for month in (1, 2, 3)
    ]
    for row, cumulative_customers in zip(
        monthly_rows, (60_000, 90_000, 120_000), strict=True
    ):
        assert row.orders == 60_000
        assert row.approx_customers == pytest.approx(60_000, rel=0.03)
        assert row.approx_customers_to_date == pytest.approx(
            cumulative_customers, rel=0.03
        )
    assert_same_rows(
        estimates.estimate_active_customers(orders_df.repartition(5)), monthly_rows
    )


def test_quantile_rank_error_is_within_tolerance(spark):
    # Each order's value equals its rank in ascending order.
    order_count = 100_003
    orders_df = spark.range(order_count).selectExpr(
        "DATE '2025-01-15' AS order_date",
        "'DELIVERED' AS status",
        f"double(id * 7919 % {order_count} + 1) AS order_value",
    )
    (row,) = estimates.estimate_order_value_quantiles(orders_df).collect()
    expected_ranks = [quantile * order_count for quantile in (0.5, 0.9, 0.99)]
    assert [row.p50, row.p90, row.p99] == pytest.approx(
        expected_ranks, abs=order_count / 1000
    )


def test_heavy_hitters_include_one_percent_and_exclude_below_half_percent(spark):
    bucket = F.col("id") % 1000
    key_value = (
        F.when(bucket < 333, F.when(bucket < 100, " guest ").otherwise("guest"))
        .when(bucket < 343, "one percent")
        .when(bucket < 347, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    valid_keys_df = spark.range(200_000).select(key_value.alias("key_value"))
    null_or_blank_df = spark.range(100_000).select(F.when(bucket < 500, " "))
    keys_df = valid_keys_df.union(null_or_blank_df).withColumn(
        "key_column", F.lit("ids")
    )
    actual = {
        row.key_value: row.approx_rows
        for row in estimates.find_heavy_hitters(keys_df).collect()
    }
    assert actual == pytest.approx({"guest": 66_600, "one percent": 2_000}, abs=1_000)


def test_order_value_quantiles_report_is_within_error_bounds(spark, odd_archive):
    orders_pdf = run_sql(odd_archive, load_statement("order_summary")).to_pandas()
    groups = orders_pdf.groupby(
        [orders_pdf.order_date.map(lambda day: day.replace(day=1)), "status"]
    )
    report_rows = reports.order_value_quantiles(spark, odd_archive).collect()
    assert {row[:2]: row.orders for row in report_rows} == groups.size().to_dict()
    for row in report_rows:
        values = sorted(groups.get_group(row[:2]).order_value)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row.orders) for rank in ranks)
                <= row.orders / 1000 + 1
            )


def test_skewed_keys_report_is_within_error_bounds(spark, odd_archive):
    report_rows = reports.skewed_keys(spark, odd_archive).collect()
    for feed, column in reports.JOIN_COLUMNS:
        rows = archives.read(odd_archive, f"raw_{feed.name}")
        counts = Counter(
            filter(None, (trim(row[feed.columns.index(column)]) for row in rows))
        )
        error_bound = counts.total() / 200
        reported = {
            value: count
            for name, value, count in report_rows
            if name == f"{feed.name}.{column}"
        }
        assert reported.keys() >= {
            value for value in counts if counts[value] >= 2 * error_bound
        }
        for value, estimate in reported.items():
            assert abs(estimate - counts[value]) <= error_bound <= counts[value]


@pytest.mark.parametrize(
    "query",
    [reports.active_customers, reports.order_value_quantiles, reports.skewed_keys],
)
def test_empty_archive_returns_no_estimates(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []
