"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopstrata.analytics import baskets
from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS
from shopstrata.models.cancellation import CancellationModel
from shopstrata.models.recommendations import recommend
from shopstrata.operators import checks, files, findings, history, merge, summaries
from shopstrata.operators.cleaning import to_silver
from shopstrata.operators.ranking import top_n_per_group
from shopstrata.plans.bronze import BronzeTable
from shopstrata.plans.incremental import refresh_gold
from shopstrata.plans.ingestion import merge_new_files
from shopstrata.plans.warehouse import Warehouse
from shopstrata.queries import landing, profiles
from shopstrata.queries.inputs import Layers
from shopstrata.sources.landing import TableLanding
from shopstrata.sources.scratch import materialize
from tests.support.rows import create_raw_df
from tests.support.sessions import override_spark_conf

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with override_spark_conf(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_executed_plan(df):
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture
def written(monkeypatch):
    """Record the executed plan of each Parquet write in a test, in order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def layers(spark, odd_archive):
    return Layers(spark, odd_archive)


@pytest.fixture
def crowded_items(spark):
    """Return skewed raw order items, with a third of the rows in a single order."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, '0', string(id)) order_id",
        "'Mug' product",
        "'1' quantity",
        "string(abs(hash(id) / 100)) price",
    )


def test_item_cleaning_avoids_shuffle_and_parses_each_number_once(plan, layers):
    cleaning_plan = plan(layers.items)
    assert "Exchange" not in cleaning_plan and cleaning_plan.count("RLIKE") == 2


def test_order_summary_shuffles_each_feed_once(plan, layers):
    assert plan(layers.order_summary).count("Exchange") == 2


def test_checks_scan_each_table_once_and_share_one_key_shuffle(plan, layers):
    silver_dfs = {
        feed: materialize(df, feed.name) for feed, df in layers.silver.items()
    }
    query_plan = plan(checks.check_all(layers.bronze, silver_dfs))
    assert (
        query_plan.count("FileScan") == 6
        and query_plan.count("Exchange hashpartitioning") == 1
    )
    assert "Join" not in query_plan


def test_checks_scan_order_items_once_without_materialized_silver(plan, layers):
    assert plan(checks.check_from_bronze(layers.bronze)).count("price:string") == 1


@pytest.mark.parametrize(
    "query", [landing.feed_readiness, landing.ledger_reconciliation]
)
def test_listing_files_does_not_read_their_content(spark, odd_archive, plan, query):
    assert "content" not in plan(query(spark, odd_archive))


def test_single_column_report_prunes_other_columns(spark, odd_archive, plan):
    scans = re.findall(
        r"ReadSchema: (\S+)", plan(profiles.date_format_profile(spark, odd_archive))
    )
    assert scans == ["struct<order_date:string>"]


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan, crowded_items):
    query_plan = plan(
        top_n_per_group(crowded_items, ["order_id"], [F.col("price")], 10)
    )
    assert "Partial" in query_plan.partition("Exchange")[2]


def test_order_lines_use_skew_join_for_large_order(spark, plan, crowded_items):
    orders_df = spark.range(30_000).selectExpr(
        "string(id) order_id",
        "'C1' customer_id",
        "'1/2/25' order_date",
        "'Delivered' status",
    )
    df = summaries.order_lines(
        to_silver(orders_df, ORDERS), to_silver(crowded_items, ORDER_ITEMS)
    )
    assert df.toArrow().num_rows == 30_000
    assert "skew=true" in plan(df)


def test_merge_handles_skew_on_both_sides_without_row_explosion(plan, crowded_items):
    batch_df = crowded_items.withColumn("quantity", F.col("price"))
    merged_df = merge.merge(crowded_items, batch_df, ORDER_ITEMS)
    assert merged_df.toArrow().num_rows == 30_000
    executed_plan = plan(merged_df).partition("Initial Plan")[0]
    assert executed_plan.count("Join(skew=true)") == executed_plan.count("Join") == 2


@pytest.mark.parametrize("in_turn", [False, True], ids=["one delivery", "in turn"])
def test_bronze_merge_splits_skewed_key_in_every_join(
    folder, written, crowded_items, in_turn
):
    table = BronzeTable(folder / "items", ORDER_ITEMS)
    table.load(crowded_items)
    if in_turn:
        table.load_in_turn(crowded_items, F.lit(1))
    else:
        table.load(crowded_items)
    *_, actions_plan, update_plan = written
    assert actions_plan.count("Join(skew=true)") == 2
    assert update_plan.count("Join(skew=true)") == 1
    assert table.last_load().conflict_rows == 10_000


def test_customer_lookups_use_skew_join_for_guest_account(spark):
    orders_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "string(id) order_id",
        "if(id % 3 = 0, '0', string(id)) customer_id",
        "date_from_unix_date(int(id)) order_date",
        "double(id) order_value",
        "'DELIVERED' status",
    )
    customers_df = spark.range(30_000).selectExpr(
        "string(id) customer_id",
        "'Ann' name",
        "string(id % 9) city",
        "current_date batch_date",
    )
    as_of_df = history.join_customer_as_of(
        orders_df, history.build_customer_history(customers_df)
    )
    assert "Join(skew=true)" in get_executed_plan(as_of_df)
    assert "Join(skew=true)" in get_executed_plan(
        CancellationModel.fit(orders_df, customers_df).score(orders_df)
    )


def test_incremental_refresh_uses_skew_join_for_guest_account_totals(
    spark, folder, written
):
    warehouse = Warehouse(folder)
    guest_rows = [("0", "Guest", "Oslo")]
    for feed, table in warehouse.bronze.items():
        table.load(create_raw_df(spark, feed, guest_rows if feed == CUSTOMERS else []))
    totals_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "string(id) order_id",
        "if(id % 3 = 0, '0', string(id)) customer_id",
        "current_date order_date",
        "'DELIVERED' status",
        "id total_items",
        "double(hash(id)) amount",
    )
    warehouse.order_totals.overwrite(totals_df)
    refresh_gold(
        warehouse, {feed: table.read() for feed, table in warehouse.bronze.items()}
    )
    assert "Join(skew=true) [customer_id#" in "".join(written)


def test_median_price_lookup_uses_skew_join_for_best_seller(crowded_items):
    items_df = to_silver(
        crowded_items.withColumn("product", F.col("order_id")), ORDER_ITEMS
    )
    assert "Join(skew=true)" in get_executed_plan(
        findings.find_price_outliers(items_df)
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (baskets.compute_pair_affinity, "product"),
        (baskets.frequent_sets, "product"),
        (recommend, "place"),
    ],
)
def test_product_in_every_order_triggers_skew_join(spark, written, job, key):
    purchases_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "string(id div 3) order_id",
        "string(id div 3) customer_id",
        "if(id % 3 = 0, 'Gift wrap', string(id % 900)) product",
        "'DELIVERED' status",
    )
    # AQE splits a skewed partition by map task, so the map tasks must not be coalesced into one.
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        final_plan = get_executed_plan(job(purchases_df))
    assert key in re.findall(
        r"Join\(skew=true\) \[(\w+)#", "".join([*written, final_plan])
    )


def test_find_new_files_avoids_shuffle_with_large_ledger_and_few_new_files(spark):
    paths_df = spark.range(20_000).selectExpr(
        "concat('orders/', md5(string(id)), '.csv') file_path"
    )
    landing_df = materialize(paths_df.withColumn("content", F.lit("header")), "landed")
    ledger_df = materialize(
        paths_df.filter("NOT file_path LIKE 'orders/000%'"), "ledger"
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        executed_plan = get_executed_plan(files.new_files(landing_df, ledger_df))
    assert (
        "StringStartsWith" in executed_plan
        and "Exchange hashpartitioning" not in executed_plan
    )


def test_ingestion_reads_landing_file_contents_once(folder, layers, written):
    merge_new_files(TableLanding(layers.archive.landing_files()), Warehouse(folder))
    assert "".join(written).count("content:string") == 1
