"""Test archive builders. All rows and files, including the malformed ones, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopstrata.feeds import FEEDS, Feed

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    **{
        f"raw_{feed.name}": pa.schema(
            {**dict.fromkeys(feed.columns, TEXT), "batch_date": "date32"}
        )
        for feed in FEEDS
    },
    "landing_files": pa.schema(
        {"file_path": TEXT, "modified_at": TIME, "content": TEXT}
    ),
    "processed_raw_files": pa.schema(
        {"file_path": TEXT, "dataset": TEXT, "processed_at": TIME}
    ),
}

# Per column: values that Silver accepts, and values that it rejects.
FIELD_VARIANTS = {
    "name": (
        [
            "Ann Lee",
            "ann  lee",
            " Ann Lee\t",
            "Bo",
            'Cy "C", Jr',
            "Émile",
            "Ａ",
            "\U0001f600",
        ],
        [None, "", " ", "\t \t"],
    ),
    "city": (["Oslo", "OSLO", "\tOslo", "New   Town", "\u00a0"], [None, "", "  "]),
    "order_date": (
        [
            "2025-06-30",
            " 07/01/2025",
            "04-08-2025 ",
            "8/9/25",
            "10/1/25",
            "1/2/99",
            "0001-01-01",
        ],
        [
            None,
            "",
            "2025-02-29",
            "8/15/2025",
            "2025-8-5",
            "2025-08-15 10:00",
            "0000-01-01",
        ],
    ),
    "status": (
        ["Delivered", " delivered ", "DELIVERED", "delıvered", "Cancelled"],
        [None, "", "Pending", "Delivered\t", "livré"],
    ),
    "product": (["Mug", " Mug", "mug", "Tea,  green", "Pot", "\t"], [None, "", " "]),
    "quantity": (
        ["1", " 2 ", "03", "+1", "2.7", "1e1", "1.", "2147483647.5"],
        [None, "", "0", "-1", "0.9", "2147483648", "two", "1\t", "1d", "٣"],
    ),
    "price": (
        ["10.50", "0", "-0", ".99", " 1.25E2 ", "7", "1050"],
        [
            None,
            "",
            "-0.01",
            "12,50",
            "$18.40",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            ".",
        ],
    ),
}

EARLY = datetime(2001, 1, 1, tzinfo=UTC)
LATE = datetime(2025, 10, 30, tzinfo=UTC)
EDGE_CASE_FILES = [
    (
        "customers/a.CSV",
        EARLY,
        '\ufeff\r\n \t\r\n"NAME", customer_id ,city\r\nX1,"A,\\"B\\"",\r\n',
    ),
    ("customers/empty.csv", LATE, ""),
    ("customers/blank.csv", LATE, "\ufeff \n\t"),
    ("customers/.csv", LATE, 'customer_id,name,city\n"",,\nX2\nX2\nX3,a,b,c,'),
    (
        "orders/twice.csv",
        LATE,
        "order_id,order_id,,status\nY1,X1,1/2/25,Delivered\n\n,,,\n",
    ),
    ("orders/recorded.csv", LATE, "order_id,customer_id,order_date,status\nY2,X1,,\n"),
    ("orders/resent.csv", EARLY, 'any header\r\n\r\n"Y2",X1,"",,surplus'),
    (
        "customers/wide.csv",
        LATE,
        "City,a.`b`,É,,name,customer_id,NAME\nOslo,1,2,3,Bo,X4,B\nAlta\n",
    ),
    (
        "customers/wide (1).csv",
        LATE,
        "city,é,name,customer_id,action\nAlta,,\nOslo,1,2\n",
    ),
    ("orders/old/deep.csv", LATE, "order_id\nY3\n"),
    ("Orders/capital.csv", LATE, "order_id\nY4\n"),
    ("orders.csv", LATE, "order_id\nY5\n"),
    ("order_items/part.csv.tmp", LATE, "order_id\nY6\n"),
    ("order_items/long.csv", LATE, f'no header\nY1,"{"a, " * 20_000}",1,2.50'),
]
EDGE_CASE_LEDGER = [
    ("orders/recorded.csv", "orders", EARLY),
    ("orders/recorded.csv", "customers", LATE),
    ("orders/TWICE.csv", "orders", LATE),
    ("orders/old/deep.csv", "orders", EARLY),
]


def generate_duplicate_key_rows(
    feed: Feed, batch_dates: Sequence[date], count: int, ids: int, seed: int = 0
) -> list[tuple]:
    """Generate random rows from a small ID pool, so keys repeat within and across batch dates."""
    rng = random.Random(f"{feed.name} {seed}")

    def generate_value(column: str) -> str | None:
        if column in FIELD_VARIANTS:
            valid, invalid = FIELD_VARIANTS[column]
        else:
            key = f"{'X' if column == 'customer_id' else 'Y'}{rng.randrange(ids)}"
            valid = [key] * 6 + [f" {key} ", key.lower()]
            invalid = [None, "", " "]
        return rng.choice(valid if rng.random() < 0.85 else invalid)

    rows = [
        (*map(generate_value, feed.columns), rng.choice(batch_dates))
        for _ in range(count)
    ]
    null_row = (*[None] * len(feed.columns), batch_dates[-1])
    return [*rows, *rng.sample(rows, count // 20), null_row]


def with_edge_cases(sample_archive: Path) -> dict[str, list[tuple]]:
    """Return a sample archive's tables with duplicate-key rows and edge-case files added."""
    tables = {name: read(sample_archive, name) for name in SCHEMAS}
    for feed, count in zip(FEEDS, (500, 700, 2500), strict=True):
        rows = tables[f"raw_{feed.name}"]
        rows += generate_duplicate_key_rows(
            feed, sorted({row[-1] for row in rows}), count, ids=150
        )
    tables["landing_files"] += EDGE_CASE_FILES
    tables["processed_raw_files"] += EDGE_CASE_LEDGER
    return tables


def read(archive: Path | str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{archive}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def write(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
