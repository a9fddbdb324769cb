"""Versioned Parquet tables with atomic commits.

Spark can't overwrite a Parquet directory that it is reading, and a failed overwrite loses the data.
Each write therefore goes to a new version directory and is committed by a small manifest listing
the table's data directories. Readers use the latest manifest; an existing DataFrame stays pinned
to its snapshot. Files are never deleted. Each table supports a single writer at a time.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import lru_cache
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstrata.functions.dates import truncate_to_month
from shopstrata.operators.relational import quote_identifier
from shopstrata.sizing import bounded_tasks
from shopstrata.sources.locations import Location

MANIFEST = "manifest.json"
# An append compacts the table once it has this many data directories.
MAX_FOLDERS = 32
MAX_CHANGE_SETS = 8
WRITE_OPTIONS = {
    # The manifest marks a write as complete, so the _SUCCESS file is unnecessary.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: its Parquet directories and the metadata (`notes`) committed with them.

    `attached` directories hold no table rows, but must be retained for the table's lifetime. A
    version is `uneven` if some of its directories were written with a different schema.
    """

    name: str
    columns: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any] = field(default_factory=dict)
    attached: list[str] = field(default_factory=list)
    uneven: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class Table:
    """A versioned table that supports reads, overwrites and appends.

    If `view` is set, that catalog view is updated on every commit.
    """

    def __init__(self, location: Location, view: str | None = None):
        self.location = location
        self.view = view
        self.spark = location.spark
        self.name = location.path.rpartition("/")[2]
        # Committed versions are immutable, so the manifest and file listing can be cached.
        self._version = lru_cache(maxsize=1)(self._read_manifest)
        self._rows = lru_cache(maxsize=1)(lambda name: self._open(self._version(name)))

    def current(self) -> Version | None:
        """Return the latest committed version, ignoring directories left by failed writes."""
        for name in reversed(self._version_names()):
            if (self.location / name / MANIFEST).exists():
                return self._version(name)
        return None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.current() is not None

    def note(self, name: str, default: Any = None) -> Any:
        """Return a current metadata value. Metadata is committed atomically with the data."""
        version = self.current()
        return version.notes.get(name, default) if version else default

    def read(self) -> DataFrame:
        """Read the current version. Raises `MissingTableError` if there is none."""
        return self._rows(self._require_current().name)

    def create_if_missing(self, schema: str) -> None:
        """Create an empty table with the given schema if the table doesn't exist."""
        if not self.exists():
            self.publish(
                Version(self._next_name(), StructType.fromDDL(schema).jsonValue(), [])
            )

    def overwrite(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Replace the data and schema, and return the table read back from storage."""
        self.publish(self.prepare(rows, **notes))
        return self.read()

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append rows atomically, and return only those rows read back from storage."""
        version = self._require_current()
        if len(version.folders) >= MAX_FOLDERS:
            version = self.prepare(self.read())
        staged = self.prepare(rows.to(version.schema), **notes)
        self.publish(
            Version(
                staged.name, version.columns, version.folders + staged.folders, notes
            )
        )
        return self._scan(version.schema, staged.folders)

    def prepare(self, rows: DataFrame, **notes: Any) -> Version:
        """Stage a version that is invisible to readers until `publish` commits it."""
        name = self._next_name()
        folder = f"{name}/rows"
        self._write(rows, folder)
        return Version(name, rows.schema.jsonValue(), [folder], notes)

    def publish(self, version: Version) -> None:
        """Commit the version, inheriting attached directories and any metadata it doesn't set."""
        previous = self.current() or Version("", {}, [])
        reuses_folders = not set(previous.folders).isdisjoint(version.folders)
        inherited = {
            "notes": previous.notes | version.notes,
            "attached": previous.attached + version.attached,
            "uneven": reuses_folders
            and (previous.uneven or previous.columns != version.columns),
        }
        manifest = json.dumps(asdict(version) | inherited)
        (self.location / version.name / MANIFEST).write_text(manifest)
        if self.view:
            self.register_view(self.view)

    def register_view(self, view: str) -> None:
        """Create or replace a catalog view so that SQL readers see the current version."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {self._as_sql(self._require_current())}"
        )

    def superseded(self) -> list[str]:
        """List paths in older versions that are no longer referenced, for a retention job."""
        version = self.current()
        if version is None:
            return []
        referenced = {*version.folders, *version.attached}
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(path: str) -> Iterator[str]:
            if path in ancestors:
                for name in (self.location / path).names():
                    yield from find_unreferenced(f"{path}/{name}")
            elif path not in referenced:
                yield (self.location / path).path

        older_versions = [name for name in self._version_names() if name < version.name]
        return [path for name in older_versions for path in find_unreferenced(name)]

    def _require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise MissingTableError(f"No table at {self.location.path}")
        return version

    def _read_manifest(self, name: str) -> Version:
        return Version(**json.loads((self.location / name / MANIFEST).read_text()))

    def _open(self, version: Version) -> DataFrame:
        return self._scan(version.schema, version.folders)

    def _as_sql(self, version: Version) -> str:
        return self._scan_as_sql(version.schema, version.folders, version.uneven)

    def _scan_as_sql(
        self, schema: StructType, folders: Sequence[str], uneven: bool
    ) -> str:
        """Express `_scan` as SQL. Missing columns are null; detecting them opens every file."""

        def build_select(source: str, stored_cols: Collection[str]) -> str:
            def format_column(name: str, dtype: str) -> str:
                return (
                    quote_identifier(name)
                    if name in stored_cols
                    else f"NULL::{dtype} AS {quote_identifier(name)}"
                )

            columns = ", ".join(
                format_column(col.name, col.dataType.simpleString()) for col in schema
            )
            return f"SELECT {columns} FROM {source}"

        def format_source(pattern: str) -> str:
            return "parquet." + quote_identifier(
                f"{self.location.absolute().literal_path}/{pattern}"
            )

        glob_source = format_source("{" + ",".join(folders) + "}")
        if uneven:
            source = f"{glob_source} WITH (mergeSchema true)"
            return build_select(
                source, self.spark.sql(f"SELECT * FROM {source}").columns
            )
        if len(folders) > MAX_FOLDERS:
            return build_select(glob_source, schema.names)
        # Spark logs a long warning for glob paths, so scan directories separately if there are few.
        scans = [
            build_select(format_source(folder), schema.names) for folder in folders
        ]
        return " UNION ALL ".join(scans) or build_select("range(0)", ())

    def _version_names(self) -> list[str]:
        return [
            name
            for name in self.location.names()
            if name[0] == "v" and name[1:].isdecimal()
        ]

    def _next_name(self) -> str:
        last_version = max((int(name[1:]) for name in self._version_names()), default=0)
        return f"v{last_version + 1:08d}"

    def _write(self, rows: DataFrame, folder: str) -> None:
        with bounded_tasks(rows):
            rows.write.options(**WRITE_OPTIONS).parquet((self.location / folder).path)

    def _write_split(
        self, rows: DataFrame, folder: str, partition_col: str
    ) -> dict[str, str]:
        """Write partitioned data and return a mapping from partition value to directory."""
        target = self.location / folder
        with bounded_tasks(rows):
            rows.write.options(**WRITE_OPTIONS).partitionBy(partition_col).parquet(
                target.path
            )
        partition_names = [
            name for name in target.names() if name.startswith(f"{partition_col}=")
        ]
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partition_names}

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [(self.location / folder).literal_path for folder in folders]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)


class KeyedTable(Table):
    """A merge-on-read table with a non-null key, where upserts write only the affected keys.

    The first directory holds the base data and each later one a change set, applied at read time.
    After `MAX_CHANGE_SETS` change sets, the table is compacted into a single directory.
    """

    def __init__(self, location: Location, key: Sequence[str], view: str | None = None):
        super().__init__(location, view)
        self.key = list(key)

    def upsert(
        self, rows: DataFrame, replacing: DataFrame | None = None, **notes: Any
    ) -> None:
        """Insert `rows`, replacing all existing rows with the same keys.

        `replacing` holds all recomputed keys, without duplicates. Any that are missing from `rows`
        are deleted.
        """
        self.publish(self.prepare_upsert(rows, replacing, **notes))

    def prepare_upsert(
        self, rows: DataFrame, replacing: DataFrame | None, **notes: Any
    ) -> Version:
        """Stage an upsert that is invisible to readers until `publish` commits it."""
        version = self.current()
        if version is None or not version.folders:
            return self.prepare(rows, **notes)
        if len(version.folders) > MAX_CHANGE_SETS:
            version = self.prepare(self.read())
        changes_df = rows.withColumn("_present", F.lit(True))
        if replacing is not None:
            tombstones_df = replacing.join(
                rows.select(*self.key).distinct(), self.key, "left_anti"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        staged = self.prepare(
            changes_df.withColumn("_change_set", F.lit(len(version.folders)))
        )
        return Version(
            staged.name,
            rows.schema.jsonValue(),
            version.folders + staged.folders,
            notes,
        )

    def _open(self, version: Version) -> DataFrame:
        base_df = self._scan(version.schema, version.folders[:1])
        if len(version.folders) <= 1:
            return base_df
        changes_df = self._scan(_change_schema(version), version.folders[1:])
        return self.spark.sql(
            self._applied("{rows}", "{changes}"), rows=base_df, changes=changes_df
        )

    def _as_sql(self, version: Version) -> str:
        base_sql = self._scan_as_sql(
            version.schema, version.folders[:1], version.uneven
        )
        if len(version.folders) <= 1:
            return base_sql
        changes_sql = self._scan_as_sql(
            _change_schema(version), version.folders[1:], version.uneven
        )
        return self._applied(f"({base_sql})", f"({changes_sql})")

    def _applied(self, rows: str, changes: str) -> str:
        """Build SQL that applies each key's latest change set to the base rows."""
        key = ", ".join(map(quote_identifier, self.key))
        latest_sql = f"(SELECT {key}, max(_change_set) AS _change_set FROM {changes} GROUP BY {key})"
        join_condition = " AND ".join(
            f"own.{name} = latest.{name}" for name in map(quote_identifier, self.key)
        )
        return f"""
            SELECT * EXCEPT (_change_set, _present)
            FROM {changes} own LEFT SEMI JOIN {latest_sql} latest
                ON {join_condition} AND own._change_set = latest._change_set
            WHERE _present
            UNION ALL
            SELECT * FROM {rows} own LEFT ANTI JOIN {latest_sql} latest ON {join_condition}
        """


def _change_schema(version: Version) -> StructType:
    return version.schema.add("_change_set", "integer").add("_present", "boolean")


class MonthlyTable(Table):
    """A table partitioned by the calendar month of a date column."""

    def __init__(self, location: Location, date_column: str):
        super().__init__(location)
        self.date_column = date_column

    def month_folders(self) -> dict[date, str]:
        """Return the current partition directory for each month."""
        folders = self._require_current().folders
        return {
            date.fromisoformat(folder.rpartition("=")[2]): folder for folder in folders
        }

    def read_months(self, months: Iterable[date]) -> DataFrame:
        """Read only the partitions for the given months, each identified by its first day."""
        partitions = self.month_folders()
        folders = [
            partitions[month] for month in sorted(partitions.keys() & set(months))
        ]
        return self._scan(self._require_current().schema, folders)

    def prepare(self, rows: DataFrame, **notes: Any) -> Version:
        name = self._next_name()
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = rows.withColumn(
            "month", truncate_to_month(self.date_column)
        ).hint("rebalance", "month")
        partitions = self._write_split(rebalanced_df, f"{name}/rows", "month")
        return Version(name, rows.schema.jsonValue(), list(partitions.values()), notes)

    def replace_months(self, rows: DataFrame, months: Collection[date]) -> None:
        """Overwrite the given monthly partitions with `rows`, leaving the others unchanged.

        All partitions are committed atomically, so a row that moves between them never appears
        twice. Partitions left empty are dropped.
        """
        unchanged_folders = [
            folder
            for month, folder in self.month_folders().items()
            if month not in months
        ]
        version = self.prepare(rows)
        self.publish(
            Version(version.name, version.columns, unchanged_folders + version.folders)
        )
