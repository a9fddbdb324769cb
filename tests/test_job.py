"""Tests for the medallion job on plain CSV files: CLI, precondition checks and failure recovery.

All customer and order data is synthetic.
"""

from datetime import date

import pytest

from shopstrata.cli import main
from shopstrata.feeds import CUSTOMERS, FEEDS, ORDERS
from shopstrata.plans.medallion import MedallionJob, UncheckedSilverError, run_job
from shopstrata.plans.warehouse import Warehouse
from shopstrata.sources.landing import FolderLanding
from tests.support.rows import assert_same_rows

AS_OF = date(2025, 10, 1)
INITIAL_FILES = {
    "customers/1.csv": "customer_id,name,city\nC1,Ann,Oslo\nC2,Bo,Alta\n",
    "orders/1.csv": "order_id,customer_id,order_date,status\nO1,C1,2025-09-01,Delivered\n",
    "order_items/1.csv": "order_id,product,quantity,price\nO1,Mug,2,10.50\n",
}
INITIAL_SUMMARY = [
    ("C1", "Ann", "Oslo", 1, 1, 0, 21.0),
    ("C2", "Bo", "Alta", 0, 0, 0, 0.0),
]


@pytest.fixture
def landing(folder):
    for path, content in INITIAL_FILES.items():
        (folder / "landing" / path).write_text(content)
    return folder / "landing"


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder / "tables")


@pytest.fixture
def command(landing, warehouse):
    path_args = ["--landing", landing.path, "--tables", warehouse.location.path]
    return lambda subcommand, *args: main([subcommand, *path_args, *args])


def raise_storage_error(*_, **__):
    raise OSError("made-up storage failure")


def test_failed_quality_gate_saves_results_and_leaves_gold_unchanged(
    spark, command, landing, warehouse, capsys
):
    assert command("run", "--catalog-schema", "shop") == 0
    assert "gold_customer_summary" in capsys.readouterr().out
    assert_same_rows(spark.table("shop.gold_customer_summary"), INITIAL_SUMMARY)
    customers_version = warehouse.bronze[CUSTOMERS].current()

    (landing / "orders/2.csv").write_text("header\nO2,C2,2025-10-02,Delivered\n")
    assert command("run", "--catalog-schema", "shop", "--as-of", str(AS_OF)) == 3
    failed_checks_df = spark.table("shop.data_quality_results").filter(
        "status = 'FAIL'"
    )
    assert_same_rows(failed_checks_df.select("check"), [("Future order date",)])
    assert_same_rows(spark.table("shop.gold_customer_summary"), INITIAL_SUMMARY)
    assert spark.table("shop.processed_raw_files").count() == 4
    assert warehouse.bronze[CUSTOMERS].current() == customers_version

    assert main(["superseded", "--tables", warehouse.location.path]) == 0
    superseded_output = capsys.readouterr().out
    assert (
        "silver_orders/v00000001" in superseded_output
        and "gold_" not in superseded_output
    )
    assert "bronze_orders/v00000001/delivered" not in superseded_output
    audit_df = warehouse.audit_log.read().filter("dataset = 'orders'")
    expected = [(1, 1, 1, "PASS"), (2, 1, 1, "FAIL")]
    assert_same_rows(
        audit_df.select("run_no", "new_files", "new_rows", "outcome"), expected
    )


def test_missing_feed_fails_job_before_loading(folder, warehouse):
    (folder / "landing/orders/1.csv").write_text(INITIAL_FILES["orders/1.csv"])
    args = ["--landing", (folder / "landing").path, "--tables", warehouse.location.path]
    assert main(["run", *args]) == 4
    assert not warehouse.bronze[ORDERS].exists()
    assert main(["run", *args, "--stages", "silver"]) == 6


def test_strict_mode_does_not_record_files_with_merge_conflicts(
    command, landing, warehouse
):
    assert command("run", "--stages", "bronze") == 0
    (landing / "customers/2.csv").write_text(
        "header\nC1,Ann,Moss\nC1,Ann,Alta\nC3,Cy,Oslo\n"
    )
    assert command("run", "--strict") == 5
    assert warehouse.bronze[CUSTOMERS].read().count() == 2
    assert warehouse.ledger.read().count() == 3


def test_streamed_files_reach_downstream_stages_and_are_not_reloaded(
    spark, command, warehouse
):
    assert command("stream") == 0
    assert (
        spark.table("shop.bronze_orders").inputFiles()[0].count(warehouse.location.path)
    )
    assert command("run") == 7
    assert command("run", "--stages", "silver", "data_quality", "gold") == 0
    assert_same_rows(warehouse.gold_customers.read(), INITIAL_SUMMARY)


def test_stream_does_not_reload_files_in_ledger(command):
    assert command("run", "--stages", "bronze") == 0
    assert command("stream") == 7


def test_restart_does_not_repeat_completed_merges(landing, warehouse, monkeypatch):
    MedallionJob(FolderLanding(landing), warehouse).bronze()
    (landing / "customers/2.csv").write_text("header\n,No Id,Oslo\n")
    (landing / "orders/2.csv").write_text("header\n,C1,,\n")
    monkeypatch.setattr(warehouse.bronze[ORDERS], "publish", raise_storage_error)
    with pytest.raises(OSError, match="made-up"):
        MedallionJob(FolderLanding(landing), warehouse).bronze()
    assert warehouse.ledger.read().count() == 3

    (landing / "customers/3.csv").write_text("header\nC3,Cy,Oslo\n")
    reopened = Warehouse(warehouse.location)
    MedallionJob(FolderLanding(landing), reopened).bronze()
    customer_ids_df = reopened.bronze[CUSTOMERS].read().select("customer_id")
    assert_same_rows(customer_ids_df, [("C1",), ("C2",), ("C3",), (None,)])
    assert_same_rows(
        reopened.bronze[ORDERS].read().select("order_id"), [("O1",), (None,)]
    )
    expected = [*INITIAL_FILES, "customers/2.csv", "orders/2.csv", "customers/3.csv"]
    assert_same_rows(
        reopened.ledger.read().select("file_path"), [(path,) for path in expected]
    )


def test_gold_publish_requires_both_tables_and_checked_silver(
    spark, folder, landing, monkeypatch
):
    warehouse = run_job(spark, landing.path, (folder / "tables").path, AS_OF)
    published_versions = [table.current() for table in warehouse.gold]
    job = MedallionJob(FolderLanding(landing), warehouse, AS_OF)

    monkeypatch.setattr(warehouse.gold_customers, "prepare", raise_storage_error)
    with pytest.raises(OSError, match="made-up"):
        job.gold()
    job.silver()
    with pytest.raises(UncheckedSilverError):
        job.gold()
    assert [table.current() for table in warehouse.gold] == published_versions


def test_next_run_recovers_from_partial_gold_publish(landing, warehouse):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(warehouse.gold_orders, "publish", raise_storage_error)
        MedallionJob(FolderLanding(landing), warehouse, AS_OF).run()
    assert warehouse.gold_customers.exists() and not warehouse.gold_orders.exists()

    MedallionJob(FolderLanding(landing), Warehouse(warehouse.location), AS_OF).run(
        ["bronze"]
    )
    assert_same_rows(warehouse.gold_orders.read().select("order_value"), [(21.0,)])
    outcomes_df = warehouse.audit_log.read().select("run_no", "outcome").distinct()
    assert_same_rows(outcomes_df, [(1, "ERROR"), (2, "UNCHECKED")])


def test_skipped_files_are_reported_until_fixed(command, landing, warehouse, caplog):
    (landing / "customers/_late.csv").write_text("city,name,customer_id\nMoss,Cy,C3\n")
    (landing / "customers/narrow.csv").write_text("customer_id,name\nC4,Di\n")
    assert command("run", "--stages", "bronze", "--bind", "header") == 0
    assert "customers/_late.csv is not read: HIDDEN_NAME" in caplog.text

    (landing / "customers/_late.csv").move_to(landing / "customers/late.csv")
    assert command("run", "--stages", "bronze", "--bind", "header") == 0
    rejected_df = warehouse.ingestion_log.read().filter("problem = 'MISSING_COLUMNS'")
    assert_same_rows(rejected_df.select("run_id"), [(1,), (2,)])
    expected = [*(row[:3] for row in INITIAL_SUMMARY), ("C3", "Cy", "Moss")]
    assert_same_rows(warehouse.bronze[CUSTOMERS].read(), expected)
    assert warehouse.ledger.read().count() == 4


def test_feed_option_supports_custom_merge_key_and_additional_feeds(spark, folder):
    files = {
        **INITIAL_FILES,
        "order_items/1.csv": "header\nL1,O1,Mug,1,10.50,red\nL2,O1,Mug,5,10.50,\n",
        "returns/1.csv": "header\n O1,broken\n,no order\n",
    }
    items_feed_spec = "order_items:line_id,order_id,product,quantity,price,name:line_id"
    args = ["--landing", (folder / "in").path, "--tables", (folder / "out").path]
    args += ["--feed", items_feed_spec, "--feed", "returns:order_id,why:order_id"]
    for batch in (files, {"order_items/2.csv": "header\nL2,O1,Mug,1,10.50, blue\n"}):
        for path, content in batch.items():
            (folder / "in" / path).write_text(content)
        assert main(["run", *args]) == 0
    expected = [
        ("L1", "O1", "Mug", 1, 10.5, "red"),
        ("L2", "O1", "Mug", 1, 10.5, " blue"),
    ]
    assert_same_rows(spark.table("shop.silver_order_items"), expected)
    assert_same_rows(spark.table("shop.silver_returns"), [("O1", "broken")])
    assert_same_rows(spark.table("shop.gold_customer_summary"), INITIAL_SUMMARY)


def test_late_arriving_customer_releases_quarantined_order(command, landing, warehouse):
    (landing / "orders/2.csv").write_text("header\nO2,C3,2025-09-02,Delivered\n")
    assert command("run", "--quarantine", "--source-files") == 0
    assert_same_rows(
        warehouse.quarantine.read().select("order_id", "reason"), [("O2", "ORPHAN")]
    )

    (landing / "customers/2.csv").write_text("header\nC3,Cy,Moss\n")
    assert command("run", "--quarantine", "--source-files") == 0
    assert warehouse.quarantine.read().isEmpty()
    expected = [*INITIAL_SUMMARY, ("C3", "Cy", "Moss", 1, 1, 0, 0.0)]
    assert_same_rows(warehouse.gold_customers.read(), expected)


def test_incremental_run_matches_full_rebuild_after_failed_quality_gate(
    spark, folder, landing
):
    batches = [
        {},
        {
            "orders/2.csv": "O2,C9,2025-09-02,Delivered",
            "order_items/2.csv": "O2,Pot,1,5",
        },
        {"orders/3.csv": "O2,C2,2025-09-02,Delivered"},
        {
            "orders/4.csv": "O1,C2,2025-09-01,Delivered",
            "order_items/4.csv": "O2,Tea,1,1\n" * 2,
        },
    ]
    refreshed = Warehouse(folder / "refreshed", "refreshed")
    for batch in batches:
        for path, csv_rows in batch.items():
            (landing / path).write_text(f"header\n{csv_rows}")
        MedallionJob(
            FolderLanding(landing), refreshed, AS_OF, incremental=True
        ).run_and_report()
    assert all(len(table.current().folders) == 2 for table in refreshed.gold)

    rebuilt = Warehouse(folder / "rebuilt")
    for feed in FEEDS:
        rebuilt.bronze[feed].load(refreshed.bronze[feed].read())
    MedallionJob(FolderLanding(landing), rebuilt, AS_OF).run(
        ["silver", "data_quality", "gold"]
    )
    for table in [*rebuilt.silver.values(), *rebuilt.gold]:
        assert_same_rows(spark.table(f"refreshed.{table.name}"), table.read())
