"""Pure-Python reference implementation of the job, sharing no logic with the library."""

import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date

from shopstrata.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS

STATUSES = ("DELIVERED", "CANCELLED")
REFERENTIAL_INTEGRITY = "Referential Integrity"
DATE_PATTERNS = (
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    r"(?P<month>\d\d)/(?P<day>\d\d)/(?P<year>\d{4})",
    r"(?P<day>\d\d)-(?P<month>\d\d)-(?P<year>\d{4})",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d\d)",
)


def group_by_batch_date(rows):
    """Group rows by their trailing batch date, oldest first, dropping it from each row."""
    batches = defaultdict(list)
    for *fields, batch_date in rows:
        batches[batch_date].append(tuple(fields))
    return dict(sorted(batches.items()))


def group_by_key(rows, feed):
    """Group rows by the feed's key, skipping rows with a null in any key column."""
    groups = defaultdict(list)
    for row in rows:
        if None not in get_key(row, feed):
            groups[get_key(row, feed)].append(row)
    return dict(groups)


def get_key(row, feed):
    return row[: len(feed.key)]


def merge(target, source, feed):
    target_by_key = group_by_key(target, feed)
    updates = {
        key: rows[0]
        for key, rows in group_by_key(source, feed).items()
        if len(rows) == 1
    }
    updated_rows = [updates.get(get_key(row, feed), row) for row in target]
    return updated_rows + [
        row for row in source if get_key(row, feed) not in target_by_key
    ]


def conflict_keys(target, source, feed):
    target_by_key = group_by_key(target, feed)
    return [
        key
        for key, rows in group_by_key(source, feed).items()
        if len(rows) > 1 and key in target_by_key
    ]


def trim(text):
    return (text or "").strip(" ") or None


def normalize_whitespace(text):
    normalized = re.sub(r"\s+", " ", trim(text) or "", flags=re.ASCII)
    return normalized if trim(normalized) else None


def status(text):
    normalized = (trim(text) or "").upper()
    return normalized if normalized in STATUSES else None


def parse_date(text):
    for pattern in DATE_PATTERNS:
        if match := re.fullmatch(pattern, trim(text) or "", re.ASCII):
            century = 2000 if len(match["year"]) == 2 else 0
            with suppress(ValueError):
                return date(
                    century + int(match["year"]), int(match["month"]), int(match["day"])
                )
    return None


def number(text):
    if text and set(text) <= set("0123456789+-.eE "):
        with suppress(ValueError):
            return float(text)
    return math.nan


def quantity(text):
    return int(number(text)) if 1 <= number(text) < 2**31 else None


def parse_price(text):
    return number(text) if 0 <= number(text) < math.inf else None


RULES = {
    CUSTOMERS: (trim, normalize_whitespace, normalize_whitespace),
    ORDERS: (trim, trim, parse_date, status),
    ORDER_ITEMS: (trim, trim, quantity, parse_price),
}


def get_valid_rows(bronze_rows, feed, num_extra_columns=0):
    """Return the cleaned valid rows, passing through `num_extra_columns` extra string columns."""
    rules = (*RULES[feed], *[str] * num_extra_columns)
    cleaned_rows = (
        tuple(rule(field) for rule, field in zip(rules, row)) for row in bronze_rows
    )
    return [row for row in cleaned_rows if None not in row]


def silver(bronze_rows, feed, num_extra_columns=0):
    rows = get_valid_rows(bronze_rows, feed, num_extra_columns)
    return (
        rows
        if feed is ORDER_ITEMS
        else [min(group) for group in group_by_key(rows, feed).values()]
    )


def faults(bronze_tables, silver_tables, as_of):
    """Count failed records per check, omitting the five checks that only catch cleaning bugs."""
    num_required_columns = {CUSTOMERS: 3, ORDERS: 3, ORDER_ITEMS: 2}
    ids = {feed: {row[0] for row in silver_tables[feed]} for feed in FEEDS}
    failure_counts = {}
    for feed, num_columns in num_required_columns.items():
        dataset = f"Bronze {feed.name.replace('_', ' ').title()}"
        for index, column in enumerate(feed.columns[:num_columns]):
            failure_counts[dataset, f"NULL {column}"] = sum(
                row[index] is None for row in bronze_tables[feed]
            )
        if feed is not ORDER_ITEMS:
            key_counts = Counter(row[0] for row in bronze_tables[feed]).values()
            failure_counts[dataset, f"Duplicate {feed.key[0]}"] = sum(
                count > 1 for count in key_counts
            )
    statuses = [row[3] for row in bronze_tables[ORDERS] if row[3] is not None]
    items = bronze_tables[ORDER_ITEMS]
    order_customer_ids = {row[1] for row in silver_tables[ORDERS]}
    return failure_counts | {
        ("Bronze Orders", "Invalid status"): sum(not status(text) for text in statuses),
        ("Bronze Order Items", "Invalid quantity"): sum(
            quantity(row[2]) is None for row in items
        ),
        ("Bronze Order Items", "Invalid price"): sum(
            parse_price(row[3]) is None for row in items
        ),
        ("Silver Orders", "Future order date"): sum(
            row[2] > as_of for row in silver_tables[ORDERS]
        ),
        (REFERENTIAL_INTEGRITY, "Orders with unknown customer_id"): len(
            order_customer_ids - ids[CUSTOMERS]
        ),
        (REFERENTIAL_INTEGRITY, "Items with unknown order_id"): len(
            ids[ORDER_ITEMS] - ids[ORDERS]
        ),
    }


def gold(silver_tables):
    """Build the Gold order and customer summaries from the Silver tables."""
    units = Counter()
    amounts = Counter()
    amounts_by_customer_status = defaultdict(list)
    for order_id, _, item_quantity, unit_price in silver_tables[ORDER_ITEMS]:
        units[order_id] += item_quantity
        amounts[order_id] += item_quantity * unit_price
    for order_id, customer_id, _, order_status in silver_tables[ORDERS]:
        amounts_by_customer_status[customer_id, order_status].append(amounts[order_id])

    def compute_customer_metrics(customer_id):
        delivered, cancelled = (
            amounts_by_customer_status[customer_id, order_status]
            for order_status in STATUSES
        )
        counts = (len(delivered) + len(cancelled), len(delivered), len(cancelled))
        return *counts, round(math.fsum(delivered), 2)

    orders_with_items = [row for row in silver_tables[ORDERS] if row[0] in units]
    order_summary = [
        (*row, units[row[0]], round(amounts[row[0]], 2)) for row in orders_with_items
    ]
    return order_summary, [
        (*row, *compute_customer_metrics(row[0])) for row in silver_tables[CUSTOMERS]
    ]


class ReferenceJob:
    """In-memory model of the expected table state across a series of job runs."""

    def __init__(self):
        self.bronze = {feed: [] for feed in FEEDS}
        self.silver = {}
        self.ledger_rows = 0
        self.faults = self.failed_checks = None
        self.gold_orders = self.gold_customers = self.published_on = None

    def run(self, files, as_of):
        """Simulate one job run. `files` maps each feed to its new files, each a list of rows."""
        for feed in FEEDS:
            batch_rows = [row for file in files[feed] for row in file]
            csv_rows = [tuple(field or None for field in row) for row in batch_rows]
            self.bronze[feed] = merge(self.bronze[feed], csv_rows, feed)
            self.silver[feed] = silver(self.bronze[feed], feed)
            self.ledger_rows += len(files[feed])
        self.faults = faults(self.bronze, self.silver, as_of)
        self.failed_checks = sum(count > 0 for count in self.faults.values())
        if not self.failed_checks:
            self.gold_orders, self.gold_customers = gold(self.silver)
            self.published_on = as_of

    def counts(self):
        tables = {
            **{f"bronze_{feed.name}": rows for feed, rows in self.bronze.items()},
            **{f"silver_{feed.name}": rows for feed, rows in self.silver.items()},
            "gold_order_summary": self.gold_orders,
            "gold_customer_summary": self.gold_customers,
        }
        row_counts = {
            name: None if rows is None else len(rows) for name, rows in tables.items()
        }
        return {**row_counts, "processed_raw_files": self.ledger_rows}

    def rows_in(self, layer):
        return sum(
            count or 0
            for name, count in self.counts().items()
            if name.startswith(layer)
        )
