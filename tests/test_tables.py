"""Tests for table storage and the scratch folder for intermediate results."""

import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shopstrata.operators.relational import create_dataframe
from shopstrata.sources import tables
from shopstrata.sources.locations import Location
from shopstrata.sources.scratch import materialize, create_scratch_folder
from shopstrata.sources.tables import KeyedTable, MissingTableError, MonthlyTable, Table
from tests.support.rows import assert_same_rows

SCHEMA = "id string, amount int"


def test_reading_missing_table_raises(folder):
    table = Table(folder / "table")
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_overwrite_replaces_schema_and_can_read_from_same_table(spark, folder):
    table = Table(folder / "odd [name] {1}*")
    original_df = table.overwrite(create_dataframe(spark, [("a", 1)], SCHEMA))
    updated_df = table.overwrite(
        original_df.select((F.col("amount") + 0.5).alias("share"))
    )
    assert updated_df.dtypes == [("share", "double")]
    assert_same_rows(updated_df, [(1.5,)])
    assert_same_rows(original_df, [("a", 1)])


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, folder):
    table = Table(folder / "table")
    table.overwrite(spark.range(1), run=1)
    failing_df = spark.range(2).filter(
        F.assert_true(F.col("id") == 0, "made-up failure").isNull()
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df, run=2)
    assert_same_rows(table.read(), [(0,)])
    assert table.note("run") == 1

    assert_same_rows(table.overwrite(spark.range(5, 6)), [(5,)])
    assert table.note("run") == 1
    assert [Path(path).name for path in table.superseded()] == [
        "v00000001",
        "v00000002",
    ]


def test_separate_table_instance_reads_latest_version(spark, folder):
    writer = Table(folder / "table")
    reader = Table(folder / "table")
    for value in range(2):
        writer.overwrite(spark.range(value, value + 1))
        assert_same_rows(reader.read(), [(value,)])


def test_append_compacts_folders_when_limit_is_exceeded(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table = Table(folder / "table")
    rows = [("a", 1), ("a", 1), ("b", None)]
    for row in rows:
        table.create_if_missing(SCHEMA)
        table.append(create_dataframe(spark, [row], SCHEMA))
    assert_same_rows(table.read(), rows)
    assert len(table.current().folders) == 2
    active_files = table.read().inputFiles()
    assert not any(path in file for path in table.superseded() for file in active_files)


def test_keyed_table_upserts_and_deletes_by_key(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(folder / "table", ["id"])
    expected = {}
    change_sets = [
        {"a": 1, "b": 1, "c": 1},
        {"a": 2, "b": None, "d": 2},
        {"a": None, "b": 3},
        {"d": 4},
    ]
    for changes in change_sets:
        rows = [(key, amount) for key, amount in changes.items() if amount]
        keys_df = create_dataframe(spark, [(key,) for key in changes], "id string")
        table.upsert(create_dataframe(spark, rows, SCHEMA), replacing=keys_df)
        expected = {
            key: amount for key, amount in (expected | changes).items() if amount
        }
        assert_same_rows(table.read(), expected.items())
    assert len(table.current().folders) == 2


def test_monthly_table_rewrites_only_specified_partitions(spark, folder):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    table = MonthlyTable(folder / "table", "day")
    table.overwrite(
        create_dataframe(spark, [(january,), (february,), (march,)], "day date")
    )
    original_folders = table.month_folders()

    updated_date = march.replace(day=31)
    table.replace_months(
        create_dataframe(spark, [(updated_date,)], "day date"), {february, march}
    )
    assert_same_rows(table.read(), [(january,), (updated_date,)])
    assert table.month_folders().keys() == {january, march}
    assert table.month_folders()[january] == original_folders[january]


def test_view_uses_absolute_paths_and_includes_uncompacted_changes(spark, tmp_path):
    table = KeyedTable(Location(spark, os.path.relpath(tmp_path)), ["id"])
    for amount in (1, 2):
        table.upsert(create_dataframe(spark, [("a", amount)], SCHEMA))
    table.register_view("amounts")
    assert_same_rows(spark.table("amounts"), [("a", 2)])
    assert f"file:{tmp_path}" in spark.sql("SHOW CREATE TABLE amounts").first()[0]


def test_move_does_not_overwrite_existing_target(folder):
    (folder / "old").write_text("old")
    (folder / "new").write_text("new")
    with pytest.raises(OSError):
        (folder / "new").move_to(folder / "old")
    assert (folder / "old").read_text() == "old"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "anything")
