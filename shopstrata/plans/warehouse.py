"""The tables of one deployment, each stored in a subfolder of a shared root location."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from shopstrata.feeds import CUSTOMERS, FEEDS, ORDERS, Feed, get_canonical_feed
from shopstrata.operators.relational import quote_identifier
from shopstrata.plans.bronze import BronzeTable
from shopstrata.sources.ledger import INGESTION_LOG_SCHEMA, LEDGER_SCHEMA, Ledger
from shopstrata.sources.locations import Location
from shopstrata.sources.tables import KeyedTable, Table, Version


class Warehouse:
    """A registry of tables. All state is stored in their folders, so any process can open them.

    With a `catalog_schema`, such as `shop` or `main.shop`, each table is also registered there as a
    view of the same name, updated on every write. `feeds` may override core feeds and add others.
    """

    def __init__(
        self,
        location: Location,
        catalog_schema: str | None = None,
        feeds: Sequence[Feed] = FEEDS,
    ):
        self.location = location
        self.spark = location.spark
        self.feeds = feeds
        self._schema = catalog_schema and ".".join(
            map(quote_identifier, catalog_schema.split("."))
        )

        def make_table(table_cls: type[Table], name: str, *args) -> Table:
            return table_cls(
                location / name, *args, view=self._schema and f"{self._schema}.{name}"
            )

        self.ledger = make_table(Ledger, "processed_raw_files")
        self.ingestion_log = make_table(Table, "ingestion_log")
        self.audit_log = make_table(Table, "audit_log")
        self.bronze = {
            feed: make_table(BronzeTable, f"bronze_{feed.name}", feed) for feed in feeds
        }
        self.accepted = {
            feed: make_table(Table, f"accepted_{feed.name}") for feed in FEEDS
        }
        self.quarantine = make_table(Table, "quarantine")
        self.silver = {
            feed: make_table(
                KeyedTable, f"silver_{feed.name}", get_canonical_feed(feed).key[:1]
            )
            for feed in feeds
        }
        self.quality_results = make_table(Table, "data_quality_results")
        self.quality_history = make_table(Table, "data_quality_history")
        self.order_totals = make_table(KeyedTable, "order_totals", ORDERS.key)
        self.gold_orders = make_table(KeyedTable, "gold_order_summary", ORDERS.key)
        self.gold_customers = make_table(
            KeyedTable, "gold_customer_summary", CUSTOMERS.key
        )

    @property
    def gold(self) -> list[Table]:
        """The two Gold summary tables, which are published together."""
        return [self.gold_orders, self.gold_customers]

    @property
    def main_tables(self) -> list[Table]:
        """The Bronze, Silver and Gold tables, plus the ledger."""
        return [*self.bronze.values(), *self.silver.values(), *self.gold, self.ledger]

    @property
    def tables(self) -> list[Table]:
        """Every table, whether or not it has been written."""
        logs = [
            self.ingestion_log,
            self.audit_log,
            self.quality_results,
            self.quality_history,
        ]
        optional = [*self.accepted.values(), self.quarantine, self.order_totals]
        return [*self.main_tables, *logs, *optional]

    def create_if_missing(self) -> None:
        """Create the namespace, ledger and ingestion log if they don't already exist."""
        self._create_namespace()
        self.ledger.create_if_missing(LEDGER_SCHEMA)
        self.ingestion_log.create_if_missing(INGESTION_LOG_SCHEMA)

    def resume(self) -> None:
        """Complete any interrupted publish and register a catalog view for each existing table."""
        self._create_namespace()
        self._publish_companions()
        if self._schema:
            for table in filter(Table.exists, self.tables):
                table.register_view(table.view)

    def publish_gold(self, versions: Mapping[Table, Version]) -> None:
        """Publish a prepared customer summary and its companion tables, all or nothing.

        The summary's manifest lists the companion versions and acts as the commit point. The
        companions are published after it is written, or by the next `resume` if interrupted.
        """
        primary = versions[self.gold_customers]
        primary.notes["companions"] = {
            table.name: asdict(version)
            for table, version in versions.items()
            if version is not primary
        }
        self.gold_customers.publish(primary)
        self._publish_companions()

    def _publish_companions(self) -> None:
        companions = self.gold_customers.note("companions", {})
        for table in (t for t in self.tables if t.name in companions):
            version = Version(**companions[table.name])
            current = table.current()
            if current is None or current.name < version.name:
                table.publish(version)

    def _create_namespace(self) -> None:
        self.location.make_folder()
        if self._schema:
            folder = re.sub(
                r"['\\]", r"\\\g<0>", (self.location / "catalog").absolute().path
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION '{folder}'"
            )
