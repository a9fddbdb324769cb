"""Tests for CSV file discovery, parsing and ledger tracking. The malformed files are synthetic."""

import itertools
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError

from shopstrata.feeds import CUSTOMERS, ORDERS
from shopstrata.operators import csv_text, files
from shopstrata.operators.relational import create_dataframe
from shopstrata.sources.landing import (
    ColumnBinding,
    FolderLanding,
    MissingFeedError,
    TableLanding,
)
from shopstrata.sources.ledger import Ledger
from tests.support.rows import assert_same_rows

HEADER = "customer_id,name,city\n"
FILES = {
    "customers/plain.csv": HEADER + "007, Ann ,Oslo\n" + HEADER,
    "customers/a [1].CSV": '\ufeffNAME,id,city\r\n \t\r\nC2,"Lee, \\"Bo\\"",""\r\nC3\r\nC4,a,b,c',
    "customers/empty.csv": "",
    "customers/header only.csv": HEADER,
    "customers/upload.csv.tmp": HEADER + "C5,Ignored,Oslo\n",
    "customers/old/deep.csv": HEADER + "C6,Ignored,Oslo\n",
    "orders/notes.txt": "ignored",
    "returns/other.csv": "ignored",
}


def landing_files(spark, contents):
    return create_dataframe(
        spark, list(contents.items()), "file_path string, content string"
    )


@pytest.fixture(params=["folder", "table"])
def landing_with(request, spark, folder):
    def create_landing(contents, **options):
        if request.param == "table":
            return TableLanding(landing_files(spark, contents), **options)
        for path, content in contents.items():
            (folder / path).write_text(content)
        return FolderLanding(folder, **options)

    return create_landing


@pytest.fixture
def landing(landing_with):
    return landing_with(FILES)


def test_lists_only_top_level_csv_files_in_feed_folders(landing):
    expected = [(path, "customers") for path in list(FILES)[:4]]
    assert_same_rows(landing.files(required=[CUSTOMERS]), expected)


def test_feed_without_csv_files_raises(landing):
    with pytest.raises(MissingFeedError) as exc_info:
        landing.files()
    assert exc_info.value.datasets == ["orders", "order_items"]


def test_read_binds_columns_by_position_and_tolerates_malformed_lines(landing):
    dfs_by_feed = landing.read(landing.files(required=()))
    expected = [
        ("007", " Ann ", "Oslo"),
        ("customer_id", "name", "city"),
        ("C2", 'Lee, "Bo"', None),
        ("C3", None, None),
        ("C4", "a", "b"),
    ]
    assert dfs_by_feed.keys() == {CUSTOMERS}
    assert_same_rows(dfs_by_feed[CUSTOMERS], expected)


@pytest.mark.parametrize("binding", [ColumnBinding.HEADER, ColumnBinding.ALL_NAMED])
def test_header_binding_uses_per_file_column_order(landing_with, binding):
    first_path = "customers/a+b [1].csv"
    second_path = "customers/100%.csv"
    contents = {
        first_path: "\ufeff\n City ,x.y,NAME,customer_id,name\r\nOslo,1,Ann,C1,Other\r\nAlta",
        second_path: HEADER + "C2,Bo,Moss,surplus\n",
        "customers/narrow.csv": "customer_id,name\nC3,Cy\n",
        "customers/empty.csv": "",
    }
    landing = landing_with(contents, binding=binding, source_files=True)
    validated_df = landing.screen(landing.files(required=()))
    expected_problems = zip(contents, [None, None, "MISSING_COLUMNS", "NO_HEADER"])
    assert_same_rows(validated_df.select("file_path", "problem"), expected_problems)

    customers_df = landing.read(validated_df.filter("problem IS NULL"))[CUSTOMERS]
    expected = [("C1", "Ann", "Oslo", first_path), (None, None, "Alta", first_path)]
    expected += [("C2", "Bo", "Moss", second_path)]
    assert_same_rows(customers_df.select(*CUSTOMERS.columns, "source_file"), expected)
    extra_column_values = [row.asDict().get("x.y") for row in customers_df.collect()]
    assert extra_column_values.count("1") == (binding == ColumnBinding.ALL_NAMED)


def test_finds_new_files_among_thousands_already_processed(spark, folder, tmp_path):
    (tmp_path / "customers").mkdir()
    for i in range(5000):
        (tmp_path / f"customers/{i}.csv").write_text(f"{HEADER}C{i},Ann,Oslo\n")
    ledger_df = spark.range(2, 5000).selectExpr(
        "concat('customers/', id, '.csv') file_path"
    )
    landing = FolderLanding(folder, feeds=[CUSTOMERS])
    df = landing.read(files.filter_unrecorded_files(landing.files(), ledger_df))[
        CUSTOMERS
    ]
    assert_same_rows(df.select("customer_id"), [("C0",), ("C1",)])


def test_header_validation_rejects_reordered_columns(folder):
    landing = FolderLanding(folder, check_headers=True)
    (folder / "customers/1.csv").write_text(HEADER.upper() + "C1,Ann,Oslo\n")
    assert_same_rows(
        landing.read(landing.files(required=()))[CUSTOMERS], [("C1", "Ann", "Oslo")]
    )

    (folder / "customers/2.csv").write_text("name,customer_id,city\nBo,C2,Alta\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        landing.read(landing.files(required=()))[CUSTOMERS].collect()


def test_header_check_ignores_case_quotes_and_whitespace(spark):
    cases = {
        '\ufeff\n"Customer_ID", name ,CITY\r\nC1': ("OK", 0, 0),
        "name,customer_id,city": ("REORDERED", 0, 0),
        "customer_id,name,city,": ("MISMATCH", 0, 1),
        "customer_id,name,name": ("MISMATCH", 1, 0),
        "C1,Ann,Oslo": ("MISMATCH", 3, 3),
        " \t\r\n": ("EMPTY", 3, 0),
    }
    contents = {f"customers/{i}.csv": content for i, content in enumerate(cases)}
    result_df = csv_text.check_headers(
        files.filter_feed_files(landing_files(spark, contents))
    )
    expected = [
        (path, "customers", *cases[content]) for path, content in contents.items()
    ]
    assert_same_rows(result_df, expected)


def test_malformed_line_numbers_count_header_and_blank_lines(spark):
    content = '\nshort header\n\nO1,"C,1",d,s\nO2,C2,d\r\nO3,C3,d,s,\n'
    files_df = files.filter_feed_files(landing_files(spark, {"orders/a.csv": content}))
    expected = [(5, 3, "SHORT", "O2,C2,d"), (6, 5, "LONG", "O3,C3,d,s,")]
    assert_same_rows(
        csv_text.find_malformed_lines(files_df).drop("file_path"), expected
    )


def test_ledger_records_each_file_once_and_skips_empty_writes(spark, folder):
    ledger = Ledger(folder / "ledger")
    loaded_at = datetime(2025, 11, 1, tzinfo=UTC)
    df = files.filter_feed_files(
        landing_files(spark, {"orders/a.csv": "", "orders/A.csv": ""})
    )
    ledger.record_new(df, loaded_at)
    initial_version = ledger.current()
    ledger.record_new(df)
    assert ledger.current() == initial_version
    assert_same_rows(
        ledger.read(), [(f"orders/{c}.csv", ORDERS.name, loaded_at) for c in "aA"]
    )
