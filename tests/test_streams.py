"""Test that streams never drop or duplicate rows, even when a restart replays a micro-batch.

All customer and order data is synthetic.
"""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopstrata.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS
from shopstrata.operators.csv_text import count_rows_per_file
from shopstrata.operators.relational import create_dataframe
from shopstrata.plans.bronze import BronzeTable
from shopstrata.session import using_defaults
from shopstrata.sources.landing import FolderLanding
from shopstrata.sources.tables import KeyedTable
from shopstrata.streaming import bronze, gold, silver
from shopstrata.streaming.inbox import Inbox
from shopstrata.streaming.quality import QualityCounters
from shopstrata.streaming.sinks import run_until_caught_up
from tests.support.rows import assert_same_rows, create_deliveries_df, create_raw_df

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


def run_with_crash_and_restart(writer, table):
    """Fail after the table is written but before the checkpoint is committed, then restart."""
    spark, publish = table.spark, table.publish

    def publish_and_crash(version):
        publish(version)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "publish", publish_and_crash)
        run_until_caught_up(spark, writer)
    run_until_caught_up(spark, writer)


def test_landed_files_are_merged_once_regardless_of_age(spark, folder):
    landing = FolderLanding(folder / "landing")
    table = BronzeTable(folder / "bronze", CUSTOMERS)
    (landing.root / "customers/1.csv").write_text("header\nC1,Ann,Oslo\n,No Id,Oslo\n")
    (landing.root / "customers/2.csv.tmp").write_text("header\nC2,Unfinished,Oslo\n")
    run_with_crash_and_restart(bronze.merge_landed_files(landing, table), table)

    old_file = landing.root / "customers/0.CSV"
    old_file.write_text("header\nC1,Ann,Alta\n")
    os.utime(Path(old_file.path), (1, 1))
    run_until_caught_up(spark, bronze.merge_landed_files(landing, table))
    assert_same_rows(table.read(), [("C1", "Ann", "Alta"), (None, "No Id", "Oslo")])


@pytest.mark.parametrize(
    "runs_after", [(1, 2, 3), (3,)], ids=["one by one", "all at once"]
)
def test_merge_result_is_independent_of_file_batching(spark, folder, runs_after):
    landing = FolderLanding(folder / "landing")
    table = BronzeTable(folder / "bronze", CUSTOMERS)
    for file_number, city in enumerate(("Oslo", "Moss", "Alta"), start=1):
        (landing.root / f"customers/{file_number}.csv").write_text(
            f"header\nC1,Ann,{city}\n"
        )
        if file_number in runs_after:
            run_until_caught_up(spark, bronze.merge_landed_files(landing, table))
    assert_same_rows(table.read(), [("C1", "Ann", "Alta")])


def test_conflicting_rows_for_already_merged_date_are_recorded_once(spark, folder):
    first_df, second_df = (
        create_deliveries_df(spark, CUSTOMERS, [(key, "Ann", "Oslo", MARCH)])
        for key in ("C1", "C2")
    )
    inbox = Inbox(folder / "inbox", first_df.schema)
    table = BronzeTable(folder / "bronze", CUSTOMERS)
    inbox.hand_over(first_df)
    inbox.hand_over(second_df)
    run_with_crash_and_restart(
        bronze.merge_deliveries(inbox.stream(), table, folder / "checkpoint"), table
    )
    assert_same_rows(table.read(), [("C1", "Ann", "Oslo")])
    assert_same_rows(table.conflicts(), [("C2", "Ann", "Oslo", 0)])


def test_restart_without_new_files_adds_no_rows(spark, folder):
    contents = [
        ("orders/1.csv", "header\nO1\nO1\n,C1\n"),
        ("orders/1.done", "header\nO2\n"),
    ]
    files_df = create_dataframe(spark, contents, "file_path string, content string")
    inbox = Inbox(folder / "inbox", files_df.schema)
    output_folder = folder / "rows"
    inbox.hand_over(files_df)
    writer = bronze.ingest_files(inbox.stream(), output_folder, folder / "checkpoint")
    for _ in range(2):
        run_until_caught_up(spark, writer)
    counts_df = count_rows_per_file(spark.read.parquet(output_folder.path))
    assert_same_rows(counts_df, [("orders/1.csv", "orders", 3, 1)])


def test_replayed_delivery_is_applied_once(spark, folder):
    march_df = create_deliveries_df(
        spark, CUSTOMERS, [("C1", "Ann", "Oslo", MARCH), (None, "March", "Oslo", MARCH)]
    )
    april_df = create_deliveries_df(
        spark, CUSTOMERS, [("C1", "Ann", "Alta", APRIL), (None, "April", "Oslo", APRIL)]
    )
    inbox = Inbox(folder / "inbox", march_df.schema)
    table = BronzeTable(folder / "bronze", CUSTOMERS)
    writer = bronze.merge_deliveries(inbox.stream(), table, folder / "checkpoint")

    inbox.hand_over(march_df)
    run_until_caught_up(spark, writer)
    for delivery_df in (april_df, april_df, march_df):
        inbox.hand_over(delivery_df)
    run_with_crash_and_restart(writer, table)
    expected = [("C1", "Ann", "Alta"), (None, "March", "Oslo"), (None, "April", "Oslo")]
    assert_same_rows(table.read(), expected)


def test_every_order_item_is_routed_to_silver_or_quarantine(spark, folder):
    inbox = Inbox(folder / "inbox", ORDER_ITEMS.schema)
    targets = [folder / name for name in ("silver", "quarantine", "checkpoint")]
    writers = silver.split_by_validity(inbox.stream(), ORDER_ITEMS, *targets)
    invalid_row = (" O1", "Pot", "two", "1")
    inbox.hand_over(
        create_raw_df(
            spark, ORDER_ITEMS, [("O1", " Mug", "2.7", "1")] * 2 + [invalid_row]
        )
    )
    for _ in range(2):
        run_until_caught_up(spark, *writers)
    assert_same_rows(spark.read.parquet(targets[0].path), [("O1", "Mug", 2, 1.0)] * 2)
    quarantine_df = spark.read.parquet(targets[1].path)
    assert quarantine_df.columns == [
        *ORDER_ITEMS.columns,
        "handover",
        "failed_column",
        "reason",
    ]
    assert_same_rows(quarantine_df, [(*invalid_row, 1, "quantity", "INVALID")])


def test_items_are_counted_once_whether_they_arrive_before_or_after_their_order(
    spark, folder
):
    orders_inbox, items_inbox = (
        Inbox(folder / feed.name, feed.schema) for feed in (ORDERS, ORDER_ITEMS)
    )
    table = KeyedTable(folder / "summary", ORDERS.key)
    writer = gold.upsert_order_summary(
        orders_inbox.stream(), items_inbox.stream(), table, folder / "checkpoint"
    )

    orders_inbox.hand_over(
        create_raw_df(spark, ORDERS, [("O1", "C2", "4/1/25", "Cancelled")])
    )
    items_inbox.hand_over(
        create_raw_df(
            spark, ORDER_ITEMS, [("O1", "Mug", "1", "2.5"), ("O2", "Pot", "3", "1")]
        )
    )
    run_until_caught_up(spark, writer)
    assert_same_rows(table.read(), [("O1", "C2", APRIL, "CANCELLED", 1, 2.5)])

    preferred_orders = [
        (order_id, "C1", "3/1/25", "Delivered") for order_id in ("O1", "O2", "O3")
    ]
    orders_inbox.hand_over(create_raw_df(spark, ORDERS, preferred_orders))
    items_inbox.hand_over(
        create_raw_df(spark, ORDER_ITEMS, [("O1", "Mug", "1", "2.5")])
    )
    run_with_crash_and_restart(writer, table)
    expected = [
        ("O1", "C1", MARCH, "DELIVERED", 2, 5.0),
        ("O2", "C1", MARCH, "DELIVERED", 3, 3.0),
    ]
    assert_same_rows(table.read(), expected)


def test_duplicate_keys_are_counted_once_across_micro_batches(spark, folder):
    inboxes = {feed: Inbox(folder / feed.name, feed.schema) for feed in FEEDS}
    counters = QualityCounters(folder / "counters")
    streams = {feed: inbox.stream() for feed, inbox in inboxes.items()}
    writer = counters.writer(streams, folder / "checkpoint")

    def enqueue_customers(*ids):
        inboxes[CUSTOMERS].hand_over(
            create_raw_df(spark, CUSTOMERS, [(key, "Ann", "Oslo") for key in ids])
        )

    enqueue_customers("C1", "C2", "C2", None, "")
    run_until_caught_up(spark, writer)
    enqueue_customers("C1", "C2", None, "null")
    run_with_crash_and_restart(writer, counters.results)
    results_df = counters.results.read()
    expected = [("Duplicate customer_id", 9, 3), ("NULL customer_id", 9, 2)]
    failed_df = results_df.filter("status = 'FAIL'").select(
        "check", "checked_rows", "failed_records"
    )
    assert_same_rows(failed_df, expected)
    assert results_df.count() == 13


def test_streaming_defaults_apply_temporarily_without_overriding_session_config(spark):
    session = spark.newSession()
    session.conf.set("shop.chosen", "own")
    with using_defaults(session, {"shop.chosen": "default", "shop.open": "default"}):
        assert session.conf.get("shop.chosen") == "own"
        assert session.conf.get("shop.open") == "default"
    assert session.conf.get("shop.chosen") == "own"
    assert session.conf.get("shop.open", None) is None
