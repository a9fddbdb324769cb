"""Evaluate any number of checks with one scan per table and a single shuffle of keys.

Each check is backed by a *counter* (`tally`) of either failing rows or rows per key value. A row
emits an *entry* for each counter that applies to it, with its increment in `marks`. Entries are
partially aggregated within each task, so even a heavily skewed key is shuffled only once per task.
Checks on the same key share a counter.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.relational import union_all

PASS = "PASS"
FAIL = "FAIL"


class Check(Protocol):
    """A check, reported under its `dataset` and `name`. The suite assigns its `counter_id`."""

    dataset: str
    name: str

    def tally(self) -> Hashable:
        """Return the counter key. Checks with equal keys share a counter."""

    def marks(self, counter_id: int) -> dict[str, Column]:
        """Map each input table to an expression for a row's counter entry, or null if it has none."""

    def failed_records(self, counter_id: int) -> Column:
        """Return the aggregate expression that computes the failure count from the counters."""


@dataclass(frozen=True, eq=False)
class RowCheck:
    """Counts the rows of the table `dataset` for which `fault` is true."""

    dataset: str
    name: str
    fault: Column

    def tally(self) -> Hashable:
        return self

    def marks(self, counter_id: int) -> dict[str, Column]:
        return {self.dataset: F.when(self.fault, _build_counter_entry(counter_id))}

    def failed_records(self, counter_id: int) -> Column:
        return F.expr(f"coalesce(sum(if(tally = {counter_id}, marks, 0)), 0)")


@dataclass(frozen=True)
class UniqueCheck:
    """Counts distinct duplicated values, not duplicate rows. Nulls are treated as one value."""

    dataset: str
    name: str
    column: str

    def tally(self) -> Hashable:
        return self.dataset, self.column

    def marks(self, counter_id: int) -> dict[str, Column]:
        return {self.dataset: _build_counter_entry(counter_id, self.column)}

    def failed_records(self, counter_id: int) -> Column:
        return F.expr(f"count_if(tally = {counter_id} AND marks > 1)")


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Counts the distinct foreign key values in `child` that are missing from `parent`.

    Child rows add zero to the parent key's counter, so orphaned keys have a total of zero.
    """

    dataset: str
    name: str
    column: str
    child: str
    parent: str

    def tally(self) -> Hashable:
        return self.parent, self.column

    def marks(self, counter_id: int) -> dict[str, Column]:
        return {
            self.child: _build_counter_entry(counter_id, self.column, marks=0),
            self.parent: _build_counter_entry(counter_id, self.column),
        }

    def failed_records(self, counter_id: int) -> Column:
        return F.expr(f"count_if(tally = {counter_id} AND marks = 0)")


class DerivedTable(NamedTuple):
    """An unmaterialized table: `columns` projected from `source` and filtered by `condition`.

    It is checked in the same scan as its source table.
    """

    source: str
    columns: Sequence[Column]
    condition: Column


Tables = Mapping[str, DataFrame | DerivedTable]


class CheckSuite:
    """Checks that are evaluated together.

    With `count_rows`, each result also includes `checked_rows`, the row count of its dataset.
    """

    def __init__(self, checks: Sequence[Check], count_rows: bool = False):
        self.checks = checks
        self._counted = (
            sorted({check.dataset for check in checks}) if count_rows else []
        )
        row_counters = [
            RowCheck(dataset, "Rows", F.lit(True)) for dataset in self._counted
        ]
        all_checks = [*checks, *row_counters]
        counter_keys = [check.tally() for check in all_checks]
        self._numbered = [
            (check, counter_keys.index(check.tally())) for check in all_checks
        ]

    def evaluate(self, tables: Tables, per: Sequence[str] = ()) -> DataFrame:
        """Evaluate every check, optionally grouping rows by the `per` columns."""
        return self.results(self.tallies(tables, per), per)

    def tallies(self, tables: Tables, per: Sequence[str] = ()) -> DataFrame:
        """Compute the counters by summing `marks` per `tally` and `key`. Supports streaming input."""
        entries_by_table = defaultdict(dict)
        for check, counter_id in self._numbered:
            for table, entry in check.marks(counter_id).items():
                entries_by_table[table][counter_id] = entry
        derived_by_source = {
            table.source: name
            for name, table in tables.items()
            if isinstance(table, DerivedTable)
        }

        def explode_entries(table: str) -> DataFrame:
            df = tables[table]
            entries = F.array(*entries_by_table[table].values())
            if derived_name := derived_by_source.get(table):
                _, columns, condition = tables[derived_name]
                df = df.select(*per, entries.alias("_marks"), *columns)
                derived_entries = (
                    F.when(condition, entry)
                    for entry in entries_by_table[derived_name].values()
                )
                entries = F.concat("_marks", F.array(*derived_entries))
            return df.select(*per, F.inline(entries))

        return (
            union_all(
                explode_entries(table)
                for table in list(entries_by_table)
                if table not in derived_by_source.values()
            )
            .filter(F.isnotnull("tally"))
            .groupBy(*per, "tally", "key")
            .agg(F.sum("marks").alias("marks"))
        )

    def results(self, counters_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return `dataset`, `check`, `failed_records` and `status`, even for checks with no entries."""
        total_exprs = [
            check.failed_records(counter_id) for check, counter_id in self._numbered
        ]
        total_cols = [f"total_{index}" for index in range(len(total_exprs))]
        totals_df = counters_df.groupBy(*per).agg(*total_exprs).toDF(*per, *total_cols)

        failure_cols = total_cols[: len(self.checks)]
        row_count_cols = total_cols[len(self.checks) :]
        columns = {
            "dataset": [F.lit(check.dataset) for check in self.checks],
            "check": [F.lit(check.name) for check in self.checks],
        }
        if row_count_cols:
            count_col_by_dataset = dict(zip(self._counted, row_count_cols, strict=True))
            columns["checked_rows"] = [
                count_col_by_dataset[check.dataset] for check in self.checks
            ]
        columns["failed_records"] = failure_cols
        array_cols = [F.array(*values).alias(name) for name, values in columns.items()]
        status = F.when(F.col("failed_records") == 0, PASS).otherwise(FAIL)
        return totals_df.select(*per, F.inline(F.arrays_zip(*array_cols))).withColumn(
            "status", status
        )


def _build_counter_entry(
    counter_id: int, column: str | None = None, marks: int = 1
) -> Column:
    key = f"`{column}`" if column else "NULL"
    return F.expr(
        f"struct({counter_id} AS tally, string({key}) AS key, {marks} AS marks)"
    )
