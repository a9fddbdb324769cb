"""Test that incremental refreshes write only the keys affected by a batch.

Full results are also compared with SQL elsewhere. All customers and orders are synthetic.
"""

from datetime import date

from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS
from shopstrata.operators import summaries
from shopstrata.operators.cleaning import to_silver
from shopstrata.plans import incremental
from shopstrata.plans.warehouse import Warehouse
from tests.support import brute_force
from tests.support.rows import assert_same_rows, create_raw_df

DAY = date(2025, 1, 1)


def make_order(order_id, customer_id, status="Delivered"):
    return order_id, customer_id, str(DAY), status


def get_last_written_keys(table):
    folder = table.location / table.current().folders[-1]
    keys_df = table.spark.read.parquet(folder.path).select(table.key)
    return sorted(key for (key,) in keys_df.collect())


def refresh_and_verify_gold(spark, folder, initial_rows, batch_rows):
    """Refresh Gold incrementally, assert it matches a full rebuild, and return the warehouse."""
    warehouse = Warehouse(folder)
    bronze = {
        feed: warehouse.bronze[feed].load(
            create_raw_df(spark, feed, initial_rows[feed])
        )
        for feed in initial_rows
    }
    totals_df = warehouse.order_totals.overwrite(incremental.order_totals(bronze))
    customers_df = to_silver(bronze[CUSTOMERS], CUSTOMERS)
    warehouse.gold_customers.overwrite(
        summaries.customer_summary(customers_df, totals_df)
    )

    changes = {
        feed: incremental.merge_and_get_changes(
            warehouse.bronze[feed], create_raw_df(spark, feed, rows)
        )
        for feed, rows in batch_rows.items()
    }
    incremental.refresh_gold(warehouse, changes)
    expected_bronze = {
        feed: brute_force.merge(initial_rows[feed], batch_rows[feed], feed)
        for feed in initial_rows
    }
    expected_silver = {
        feed: brute_force.silver(rows, feed) for feed, rows in expected_bronze.items()
    }
    assert_same_rows(
        warehouse.gold_customers.read(), brute_force.gold(expected_silver)[1]
    )
    return warehouse


def test_silver_refresh_inserts_updates_and_deletes_orders(spark, folder):
    warehouse = Warehouse(folder)
    bronze = warehouse.bronze[ORDERS]
    silver = warehouse.silver[ORDERS]
    initial_rows = [
        make_order(order_id, "C1") for order_id in ("kept", "spoilt", "twin")
    ]
    initial_rows += [make_order(" twin", "C2"), make_order("fixed", "C1", "Pending")]
    silver.overwrite(
        to_silver(bronze.load(create_raw_df(spark, ORDERS, initial_rows)), ORDERS)
    )

    batch_rows = [
        make_order("spoilt", None),
        make_order("twin", None),
        make_order("fixed", "C1"),
    ]
    changes = incremental.merge_and_get_changes(
        bronze, create_raw_df(spark, ORDERS, batch_rows)
    )
    incremental.refresh_silver(bronze, silver, changes)
    expected = [("kept", "C1"), ("twin", "C2"), ("fixed", "C1")]
    assert_same_rows(silver.read().select("order_id", "customer_id"), expected)
    assert get_last_written_keys(silver) == ["fixed", "spoilt", "twin"]


def test_gold_refresh_handles_reassigned_orders_updated_items_and_late_customers(
    spark, folder
):
    customer_ids = ("idle", "loser", "winner", "repriced", "spoilt")
    initial_rows = {
        CUSTOMERS: [(customer_id, "Ann", "Oslo") for customer_id in customer_ids],
        ORDERS: [
            make_order(f"of {customer_id}", customer_id)
            for customer_id in (*customer_ids, "late")
        ],
        ORDER_ITEMS: [
            (f"of {customer_id}", "Mug", "1", "10")
            for customer_id in (*customer_ids, "late")
        ],
    }
    batch_rows = {
        CUSTOMERS: [("late", "Bo", "Alta"), ("spoilt", None, "Oslo")],
        ORDERS: [make_order("of loser", "winner")],
        ORDER_ITEMS: [("of repriced", "Mug", "1", "25")],
    }
    warehouse = refresh_and_verify_gold(spark, folder, initial_rows, batch_rows)
    assert get_last_written_keys(warehouse.gold_customers) == sorted(
        [*customer_ids[1:], "late"]
    )


def test_new_guest_order_does_not_rewrite_existing_order_totals(spark, folder):
    initial_rows = {
        CUSTOMERS: [("guest", "Guest", "Oslo")],
        ORDERS: [make_order(f"O{index}", "guest") for index in range(100)],
        ORDER_ITEMS: [(f"O{index}", "Mug", "1", "10") for index in range(100)],
    }
    batch_rows = {CUSTOMERS: [], ORDERS: [make_order("new", "guest")], ORDER_ITEMS: []}
    warehouse = refresh_and_verify_gold(spark, folder, initial_rows, batch_rows)
    assert get_last_written_keys(warehouse.order_totals) == ["new"]
