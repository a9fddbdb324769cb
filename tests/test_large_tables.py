"""Tests for large-table optimizations: pre-shuffle filtering and bounded file and task sizes.

All customer and order data is synthetic. Size thresholds are lowered so that it counts as large.
"""

from contextlib import ExitStack
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter

from shopstrata import sizing
from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, Feed
from shopstrata.operators import lineage, merge, sieve
from shopstrata.plans import bronze, incremental
from shopstrata.plans.bronze import BronzeTable
from shopstrata.plans.warehouse import Warehouse
from shopstrata.queries import quality, streams
from shopstrata.queries.bronze import merge_metrics
from shopstrata.session import using_defaults
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Table
from tests.support import archives, brute_force
from tests.support.rows import assert_same_rows, create_raw_df, to_tuples
from tests.support.sessions import override_spark_conf

PAIRS_FEED = Feed("pairs", ("id", "value"), key=("id",))
EXISTING_PAIRS = {f"{i:05d}": "old" for i in range(5000)}
DAYS = [date(2025, month, 1) for month in range(1, 4)]


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(sieve, "MIN_BYTES", 0)
    monkeypatch.setattr(bronze, "RANGE_UNIT_BYTES", 1000)


@pytest.fixture
def pairs(spark, folder, as_if_large):
    table = BronzeTable(folder / "odd [name] 100%", PAIRS_FEED)
    table.load(create_raw_df(spark, PAIRS_FEED, list(EXISTING_PAIRS.items())))
    return table


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that spies on a function, recording its first argument's row counts."""

    def install_spy(module, name):
        row_counts = []
        original_func = getattr(module, name)

        def spy(df, *args):
            row_counts.append(df.count())
            return original_func(df, *args)

        monkeypatch.setattr(module, name, spy)
        return row_counts

    return install_spy


@pytest.fixture
def partitions(spark, monkeypatch):
    """Record shuffle partitions per Parquet write. Any file input needs 9; the session has 8."""
    monkeypatch.setattr(sizing, "input_bytes", lambda df: 2**40 * len(df.inputFiles()))
    monkeypatch.setattr(sizing, "MAX_PARTITIONS", 9)
    partition_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        partition_counts.append(int(spark.conf.get(sizing.SHUFFLE_PARTITIONS_KEY)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return partition_counts


@pytest.mark.parametrize(("blocks", "most"), [(sieve.MAX_BLOCKS, 550), (1, 5000)])
def test_bloom_filter_preserves_rows_and_has_no_false_negatives_even_when_saturated(
    spark, as_if_large, monkeypatch, blocks, most
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 10)
    candidates, unmatched = map(to_tuples, sieve.sift(df, keys_df))
    assert_same_rows(candidates + unmatched, df)
    assert set(to_tuples(keys_df)) <= set(candidates) and len(candidates) <= most


def test_merge_across_all_key_ranges_prefilters_target_rows(
    spark, pairs, rows_given_to
):
    match_counts, update_counts = (
        rows_given_to(merge, name) for name in ("matched_keys", "apply_updates")
    )
    old_folders = set(pairs.current().folders)
    upserts = {f"{i:05d}": "new" for i in range(0, 5100, 100)}
    merged_df = pairs.load(create_raw_df(spark, PAIRS_FEED, list(upserts.items())))
    assert_same_rows(merged_df, (EXISTING_PAIRS | upserts).items())
    assert 50 <= match_counts[0] < 100 and 50 <= update_counts[0] < 100
    new_folders = set(pairs.current().folders)
    assert (
        old_folders.isdisjoint(new_folders) and len(new_folders) == len(old_folders) + 1
    )


def test_key_ranges_and_unpartitioned_folders_are_filtered_in_one_scan(
    spark, pairs, monkeypatch
):
    num_ranges = len(pairs.current().folders)
    inserts = {"x": "old", "y": "old"}
    with monkeypatch.context() as patch:
        patch.setattr(bronze, "RANGE_UNIT_BYTES", 2**22)
        for row in inserts.items():
            pairs.load(create_raw_df(spark, PAIRS_FEED, [row]))
    assert len(bronze._unpartitioned_folders(pairs.current().folders)) == 2
    plans = []

    def filter_spy(df, keys_df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return sieve.sift(df, keys_df)

    monkeypatch.setattr(bronze, "sift", filter_spy)
    updates = dict.fromkeys([*list(EXISTING_PAIRS)[::100], *inserts], "new")
    merged_df = pairs.load(create_raw_df(spark, PAIRS_FEED, list(updates.items())))
    assert_same_rows(merged_df, (EXISTING_PAIRS | updates).items())
    assert len(pairs.current().folders) == num_ranges + 1
    assert len(plans) == 3 and "Union" not in plans[-1] and "crc32" not in plans[-1]


@pytest.mark.parametrize(
    "feed", [ORDERS, ORDER_ITEMS], ids=["single key", "composite key"]
)
def test_prefiltered_merge_with_duplicate_and_null_keys_matches_brute_force(
    spark, folder, as_if_large, feed
):
    table = BronzeTable(folder / "table", feed)
    expected = []
    rows = archives.generate_duplicate_key_rows(feed, DAYS, count=600, ids=120)
    for batch in brute_force.group_by_batch_date(rows).values():
        expected = brute_force.merge(expected, batch, feed)
        assert_same_rows(table.load(create_raw_df(spark, feed, batch)), expected)
        assert table.row_count() == len(expected)
    table.register_view(f"sifted_{feed.name}")
    assert_same_rows(spark.table(f"sifted_{feed.name}"), expected)


def test_key_range_files_are_compressed_and_sorted_by_key(spark, folder, as_if_large):
    table = BronzeTable(folder / "pairs", PAIRS_FEED)
    files = table.load(
        create_raw_df(spark, PAIRS_FEED, list(EXISTING_PAIRS.items())[::-1])
    ).inputFiles()
    assert len(files) > 1 and all(file.endswith(".zstd.parquet") for file in files)
    rows = to_tuples(spark.read.parquet(files[0]))
    assert len(rows) > 1 and rows == sorted(rows)


def test_order_items_are_clustered_by_product_before_range_shuffle(
    spark, folder, as_if_large, monkeypatch
):
    items = [(f"O{i}", f"Mug {i % 7}", "1", "2.50") for i in range(700)]
    product_runs = []
    original_write_ranges = BronzeTable._write_ranges

    def write_ranges_spy(table, df, *args):
        product_runs.extend(
            product for product, _ in groupby(to_tuples(df.select("product")))
        )
        return original_write_ranges(table, df, *args)

    monkeypatch.setattr(BronzeTable, "_write_ranges", write_ranges_spy)
    table = BronzeTable(folder / "items", ORDER_ITEMS)
    assert_same_rows(
        table.load(create_raw_df(spark, ORDER_ITEMS, items).coalesce(1)), items
    )
    assert len(product_runs) == 7


def test_write_task_count_scales_with_input_size(spark, folder, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2**14)
    file_counts = []
    for row_count in (20_000, 60_000):
        df = materialize(spark.range(row_count).selectExpr("xxhash64(id) id"), "ids")
        with override_spark_conf(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            written_df = Table(folder / "ids").overwrite(df.distinct())
        assert written_df.count() == row_count
        file_counts.append(len(written_df.inputFiles()))
    assert file_counts[1] > 2 * file_counts[0]


def test_spark_conf_is_restored_when_last_overlapping_context_exits(spark, partitions):
    df = materialize(spark.range(3), "ids")
    original_conf = spark.conf.getAll
    with ExitStack() as first_context, pytest.raises(OSError, match="made-up"):
        first_context.enter_context(sizing.bounded_tasks(df))
        with sizing.bounded_tasks(df):
            first_context.close()
            assert spark.conf.get(sizing.SHUFFLE_PARTITIONS_KEY) == "9"
            raise OSError("made-up storage failure")
    assert spark.conf.getAll == original_conf


def test_split_by_ids_is_exact_with_saturated_bloom_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    rows = [(f" {i}", "old") for i in range(1000)] + [(None, "old")]
    ids_df = spark.range(500).selectExpr("string(id) id")
    matched_df, unmatched_df = sieve.split_by_ids(
        create_raw_df(spark, PAIRS_FEED, rows), ids_df
    )
    assert_same_rows(matched_df, rows[:500])
    assert_same_rows(unmatched_df, rows[500:])


def test_strict_merge_prefilters_target_rows_before_conflict_check(
    spark, pairs, rows_given_to
):
    row_counts = rows_given_to(merge, "refuse_conflicts")
    initial_version = pairs.current()
    batch = [("00001", "x"), ("00002", "x"), ("new", "x"), (None, "x")] * 2 + [
        ("00003", "x")
    ]
    with pytest.raises(merge.MergeConflictError) as exc_info:
        pairs.load(create_raw_df(spark, PAIRS_FEED, batch), strict=True)
    assert exc_info.value.conflict_keys == 2 and pairs.current() == initial_version
    assert 3 <= row_counts[0] < 50


def test_incremental_refresh_prefilters_semi_join_inputs(spark, folder, monkeypatch):
    data = {
        CUSTOMERS: [(f"C{i}", "Ann", "Oslo") for i in range(500)],
        ORDERS: [(f"O{i}", f"C{i}", "1/1/25", "Delivered") for i in range(500)],
        ORDER_ITEMS: [(f"O{i}", "Mug", "1", "2") for i in range(500)],
    }
    warehouse = Warehouse(folder)
    bronze_dfs = {
        feed: warehouse.bronze[feed].load(create_raw_df(spark, feed, data[feed]))
        for feed in data
    }
    warehouse.order_totals.overwrite(incremental.order_totals(bronze_dfs))
    changes = {feed: create_raw_df(spark, feed, []) for feed in data}
    changes[ORDER_ITEMS] = create_raw_df(spark, ORDER_ITEMS, [(" O7", "Pot", "2", "5")])
    warehouse.bronze[ORDER_ITEMS].load(changes[ORDER_ITEMS])

    row_counts = []
    original_join = type(bronze_dfs[ORDERS]).join

    def join_spy(df, other, on, how):
        if how.endswith("semi"):
            row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(sieve, "MIN_BYTES", 0)
    monkeypatch.setattr(type(bronze_dfs[ORDERS]), "join", join_spy)
    incremental.refresh_gold(warehouse, changes)
    assert_same_rows(
        warehouse.gold_customers.read(), [("C7", "Ann", "Oslo", 1, 1, 0, 12.0)]
    )
    assert max(row_counts) < 10


@pytest.mark.parametrize(
    "query",
    [
        quality.failed_checks,
        quality.quality_gate,
        quality.results,
        quality.silver_checks,
        quality.bronze_checks,
        quality.trend_by_batch,
        merge_metrics,
    ],
)
def test_keyed_reports_use_more_partitions_for_large_inputs(
    spark, odd_archive, partitions, query
):
    assert query(spark, odd_archive).collect()
    assert partitions[:1] == [9]


def test_lineage_uses_more_partitions_for_large_inputs(spark, partitions):
    item_df = spark.sql(
        "SELECT 'O1' order_id, 'a.csv' source_file, 2 quantity, 1.5d price"
    )
    materialized_df = materialize(item_df, "lines")
    expected = [
        ("O1", "orders", "a.csv", 1, None),
        ("O1", "order_items", "a.csv", 1, 3.0),
    ]
    assert_same_rows(
        lineage.build_order_lineage(materialized_df, materialized_df), expected
    )
    assert partitions[1:] == [9, 9]


def test_stream_uses_more_state_partitions_for_large_inputs(
    spark, odd_archive, folder, partitions, monkeypatch
):
    monkeypatch.setattr(streams, "_checkpoint", lambda _: folder)
    assert not streams.order_summary(spark, odd_archive).isEmpty()
    assert sum(name.isdecimal() for name in (folder / "state/0").names()) == 9


@pytest.fixture
def size_in_first_write(spark, odd_archive, partitions, monkeypatch):
    """Run a query with a size config overridden and return its value during the first write."""

    def run_query(query, conf_key, value):
        sizes = []
        original_parquet = DataFrameWriter.parquet

        def parquet_spy(writer, *args, **kwargs):
            sizes.append(spark.conf.get(conf_key))
            original_parquet(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        with using_defaults(spark, {conf_key: value}), override_spark_conf(
            spark, {conf_key: value}
        ):
            assert query(spark, odd_archive).collect()
            assert spark.conf.get(conf_key) == value
        return sizes[0]

    return run_query


@pytest.mark.parametrize(
    ("chosen", "used"), [("128m", sizing.TASK_BYTES), ("65536", 65536)]
)
def test_quality_gate_caps_input_split_size(size_in_first_write, chosen, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    assert size_in_first_write(quality.quality_gate, conf_key, chosen) == str(used)


@pytest.mark.parametrize(
    ("chosen", "used"), [("1g", sizing.TASK_BYTES), ("65536", 65536)]
)
def test_quality_checks_cap_coalesced_partition_size(size_in_first_write, chosen, used):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    assert size_in_first_write(quality.results, conf_key, chosen) == str(used)


def test_merge_prefilters_both_sides_when_batch_exceeds_bloom_filter_capacity(
    spark, pairs, rows_given_to, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 4)
    target_counts, source_counts = (
        rows_given_to(merge, name) for name in ("matched_keys", "with_actions")
    )
    upserts = {f"{i:05d}": "new" for i in [*range(0, 5000, 100), *range(5000, 9000)]}
    conflicts = [("00001", "x"), ("00001", "y")]
    null_key_rows = [(None, "x")] * 2
    merged_df = pairs.load(
        create_raw_df(spark, PAIRS_FEED, [*upserts.items(), *conflicts, *null_key_rows])
    )
    assert_same_rows(merged_df, [*(EXISTING_PAIRS | upserts).items(), *null_key_rows])
    assert_same_rows(pairs.conflicts().drop("_run_id"), conflicts)
    assert 51 <= target_counts[0] < 100 and 52 <= source_counts[0] < 100


def test_rows_are_sorted_by_id_before_range_shuffle(
    spark, folder, as_if_large, monkeypatch
):
    rows = list(EXISTING_PAIRS.items())
    shuffle_input = []
    write_ranges = BronzeTable._write_ranges

    def write_ranges_spy(table, df, *args):
        shuffle_input.extend(to_tuples(df))
        return write_ranges(table, df, *args)

    monkeypatch.setattr(BronzeTable, "_write_ranges", write_ranges_spy)
    batch_df = create_raw_df(spark, PAIRS_FEED, rows[1::2] + rows[::2]).coalesce(1)
    assert_same_rows(BronzeTable(folder / "pairs", PAIRS_FEED).load(batch_df), rows)
    assert shuffle_input == rows
