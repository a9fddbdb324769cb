"""Definitions of the shop's source feeds, with their columns and business keys."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StringType, StructField, StructType

# Valid order statuses in the Silver layer.
DELIVERED = "DELIVERED"
CANCELLED = "CANCELLED"
STATUSES = (DELIVERED, CANCELLED)


@dataclass(frozen=True)
class Feed:
    """A CSV source feed. Its name is also its landing directory and its `dataset` in reports.

    Feeds are compared and hashed by name only, so a custom `order_items` definition with extra
    columns or a different key replaces ORDER_ITEMS wherever tables are looked up by feed.
    """

    name: str
    columns: tuple[str, ...] = field(compare=False)
    key: tuple[str, ...] = field(compare=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A feed's name is letters, digits and underscores, not {self.name!r}"
            )
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(
                f"The key of {self.name} must be one or more of its columns"
            )

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(column for column in self.columns if column not in self.key)

    @property
    def schema(self) -> StructType:
        """The raw schema, with every column typed as a string.

        Schema inference would turn the ID 007 into 7 and lock the table to the first batch's date
        format. Type casting happens in the Silver layer.
        """
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    def with_columns(self, extra_columns: Iterable[str]) -> "Feed":
        """Return a copy of this feed with `extra_columns` appended, skipping existing columns."""
        return replace(
            self, columns=tuple(dict.fromkeys([*self.columns, *extra_columns]))
        )


CUSTOMERS = Feed("customers", ("customer_id", "name", "city"), key=("customer_id",))
ORDERS = Feed(
    "orders", ("order_id", "customer_id", "order_date", "status"), key=("order_id",)
)
ORDER_ITEMS = Feed(
    "order_items",
    ("order_id", "product", "quantity", "price"),
    key=("order_id", "product"),
)
FEEDS = (CUSTOMERS, ORDERS, ORDER_ITEMS)

# Union of all feed columns, for tables that combine rows from multiple feeds.
ALL_COLUMNS = tuple(dict.fromkeys(column for feed in FEEDS for column in feed.columns))
# Extra lineage column that records the file a row was last loaded from.
SOURCE_FILE = "source_file"


def get_canonical_feed(feed: Feed) -> Feed:
    """Return the built-in feed with the same name, or `feed` itself if there is none."""
    return FEEDS[FEEDS.index(feed)] if feed in FEEDS else feed
