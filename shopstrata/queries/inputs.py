"""Shared query inputs: medallion layers built from the full archive, and default dates."""

from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, Feed
from shopstrata.operators import summaries
from shopstrata.operators.cleaning import to_silver
from shopstrata.parallel import run_in_parallel
from shopstrata.plans.bronze import BronzeTable
from shopstrata.plans.warehouse import Warehouse
from shopstrata.sources.archive import Archive
from shopstrata.sources.scratch import create_scratch_folder
from shopstrata.sources.tables import Table

# Fixed dates keep results reproducible regardless of the run date.
AS_OF = date(2025, 10, 1)
LANDING_RUN_TIME = datetime(2025, 11, 1, tzinfo=UTC)


class Layers:
    """Lazy Bronze, Silver and Gold layers for a full initial load, without the quality gate."""

    def __init__(self, spark: SparkSession, folder: str):
        self.archive = Archive(spark, folder)

    @cached_property
    def bronze(self) -> dict[Feed, DataFrame]:
        return self.archive.all_deliveries()

    @property
    def silver(self) -> dict[Feed, DataFrame]:
        return {CUSTOMERS: self.customers, ORDERS: self.orders, ORDER_ITEMS: self.items}

    @cached_property
    def customers(self) -> DataFrame:
        return to_silver(self.archive.deliveries(CUSTOMERS), CUSTOMERS)

    @cached_property
    def orders(self) -> DataFrame:
        return to_silver(self.archive.deliveries(ORDERS), ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return to_silver(self.archive.deliveries(ORDER_ITEMS), ORDER_ITEMS)

    @cached_property
    def order_lines(self) -> DataFrame:
        return summaries.order_lines(self.orders, self.items)

    @cached_property
    def order_products(self) -> DataFrame:
        return summaries.order_products(self.orders, self.items)

    @cached_property
    def order_totals(self) -> DataFrame:
        return summaries.order_totals(self.orders, self.items)

    @cached_property
    def order_summary(self) -> DataFrame:
        return summaries.order_summary(self.order_totals)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return summaries.customer_summary(self.customers, self.order_totals)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch folder."""
    return Warehouse(create_scratch_folder(spark, "tables"))


def initialize_tables(initial_data: Mapping[Table, DataFrame]) -> None:
    """Load initial data into new tables in parallel."""

    def load_table(table: Table) -> None:
        if isinstance(table, BronzeTable):
            table.load(initial_data[table], further_columns=initial_data[table].columns)
        else:
            table.overwrite(initial_data[table])

    run_in_parallel(next(iter(initial_data)).spark, load_table, initial_data)
