"""Data quality queries: check results, the quality gate and failing records."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS, ORDERS
from shopstrata.operators import checks, findings
from shopstrata.operators.relational import union_all
from shopstrata.plans.medallion import publish_gold, save_results_and_enforce_gate
from shopstrata.queries.inputs import AS_OF, Layers, create_scratch_warehouse
from shopstrata.sources.scratch import materialize_in_small_tasks

log = logging.getLogger(__name__)


def bronze_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the 13 Bronze checks for nulls, duplicate keys and invalid status, quantity or price."""
    return materialize_in_small_tasks(
        checks.check_bronze(Layers(spark, sf_dir).bronze), "checks"
    )


def silver_checks(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the six row checks and two referential integrity checks on Silver."""
    results_df = checks.check_silver(Layers(spark, sf_dir).silver, as_of)
    return materialize_in_small_tasks(results_df, "checks")


def results(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Save the results of all 21 checks and return them with their report position."""
    results_df = create_scratch_warehouse(spark).quality_results.overwrite(
        _check_all(spark, sf_dir, as_of)
    )
    return checks.add_report_position(results_df)


def failed_checks(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the failed checks that block Gold from being published."""
    results_df = materialize_in_small_tasks(_check_all(spark, sf_dir, as_of), "checks")
    return checks.failures(results_df).drop("checked_at")


def quality_gate(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Save check results, publish Gold only if all pass, and return the gate summary either way."""
    layers = Layers(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    try:
        save_results_and_enforce_gate(
            warehouse, checks.check_from_bronze(layers.bronze, as_of), as_of
        )
    except checks.QualityGateError as error:
        log.warning("Gold is not published. %s", error)
    else:
        publish_gold(warehouse, layers.silver)
    return checks.summarize_gate(warehouse.quality_results.read())


def trend_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Bronze checks per batch to identify which batch introduced a failure."""
    results_df = checks.check_each_delivery(Layers(spark, sf_dir).bronze)
    return materialize_in_small_tasks(results_df, "checks")


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate business keys in Bronze with their row and distinct version counts."""
    duplicate_dfs = (
        findings.find_duplicate_keys(df, feed)
        .withColumnRenamed(feed.key[0], "key_id")
        .withColumn("dataset", F.lit(feed.name))
        for feed, df in Layers(spark, sf_dir).bronze.items()
    )
    return union_all(duplicate_dfs).select(
        "dataset", "key_id", "product", "row_count", "versions"
    )


def unknown_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customer IDs in Silver orders with no match in Silver customers, with the reason."""
    layers = Layers(spark, sf_dir)
    return findings.find_unknown_customers(
        layers.orders, layers.archive.deliveries(CUSTOMERS)
    )


def unknown_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order IDs of orphaned Silver lines, with the reason and value excluded from Gold."""
    layers = Layers(spark, sf_dir)
    return findings.find_unknown_orders(layers.items, layers.archive.deliveries(ORDERS))


def future_orders(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find Silver orders dated after `as_of`, usually due to a typo or a two-digit year."""
    return findings.find_future_orders(Layers(spark, sf_dir).orders, as_of)


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find valid lines priced above 10x the product median, e.g. from a missing decimal point."""
    return findings.find_price_outliers(Layers(spark, sf_dir).items)


def _check_all(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return checks.check_from_bronze(Layers(spark, folder).bronze, as_of)
