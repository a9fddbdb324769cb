"""Landing zones where feed CSV files arrive and are retained after ingestion."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.feeds import FEEDS, SOURCE_FILE, Feed
from shopstrata.functions import csv
from shopstrata.operators import csv_text
from shopstrata.operators.files import filter_feed_files
from shopstrata.operators.relational import union_all
from shopstrata.sources.locations import Location
from shopstrata.sources.scratch import materialize

# The default maxFileAge skips files more than a week older than the latest file in the stream.
ANY_FILE_AGE = "36500d"
# Headers with more columns than this are treated as malformed and fail the load.
MAX_COLUMNS = 2000


class MissingFeedError(FileNotFoundError):
    """Raised when a feed has no CSV files at all, suggesting a wrong path or a missing export."""

    def __init__(self, datasets: list[str]):
        super().__init__(f"The landing area has no CSV file for: {', '.join(datasets)}")
        self.datasets = datasets


class ColumnBinding(StrEnum):
    """Strategy for mapping CSV fields to columns."""

    POSITION = "position"  # use the feed's column order and ignore the header
    HEADER = "header"  # match by header name and reject files with missing columns
    ALL_NAMED = "all-named"  # like HEADER, but also keep extra named columns


@dataclass(frozen=True, kw_only=True, eq=False)
class Landing(ABC):
    """Base class for landing zones. Rows with the wrong field count are padded or truncated.

    If `source_files` is set, each row includes the path of its source file.
    """

    feeds: Sequence[Feed] = FEEDS
    binding: ColumnBinding = ColumnBinding.POSITION
    source_files: bool = False

    def files(self, required: Collection[Feed] | None = None) -> DataFrame:
        """Return the `file_path` and `dataset` of each CSV file.

        Raises `MissingFeedError` if a required feed has no files. By default all are required.
        """
        files_df = self._files()
        required = self.feeds if required is None else required
        if missing := [
            feed.name for feed in required if _filter_by_feed(files_df, feed).isEmpty()
        ]:
            raise MissingFeedError(missing)
        return files_df

    def screen(self, files_df: DataFrame) -> DataFrame:
        """Validate files, adding any blocking error as `problem` and the `header` if needed."""
        if self.binding == ColumnBinding.POSITION:
            dtypes = {"header": "array<string>", "problem": "string"}
            return files_df.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
            )
        error = csv_text.header_error(self.feeds)
        return self._with_headers(files_df).withColumn("problem", error)

    @abstractmethod
    def read(self, files_df: DataFrame) -> dict[Feed, DataFrame]:
        """Read files that passed `screen` as string columns. Feeds without files are omitted."""

    @abstractmethod
    def _files(self) -> DataFrame:
        """Return the `file_path` and `dataset` of each CSV file."""

    @abstractmethod
    def _with_headers(self, files_df: DataFrame) -> DataFrame:
        """Return the `file_path`, `dataset` and `header` of the given files."""

    def _columns(self, feed: Feed, header_names: Iterable[str]) -> tuple[str, ...]:
        """Return the columns to read from files with the given header names."""
        reserved = {"", SOURCE_FILE} if self.source_files else {""}
        extra_cols = (
            sorted(set(header_names) - reserved)
            if self.binding == ColumnBinding.ALL_NAMED
            else []
        )
        if len(extra_cols) > MAX_COLUMNS:
            raise ValueError(
                f"The files of {feed.name} name more than {MAX_COLUMNS} columns"
            )
        return feed.with_columns(extra_cols).columns

    def _source(self, path: Column) -> list[Column]:
        return [path.alias(SOURCE_FILE)] if self.source_files else []


@dataclass(frozen=True, eq=False)
class FolderLanding(Landing):
    """A landing directory with one subdirectory per feed.

    Each entry ending in .csv (case-insensitive) is one delivery: either a file or a directory of
    part files that each have a header. Spark can't read names starting with `_` or `.`, so these
    are flagged as HIDDEN_NAME until they are renamed.

    If `check_headers` is set, positional binding fails when a header doesn't match the feed schema.
    """

    root: Location
    check_headers: bool = False

    def screen(self, files_df: DataFrame) -> DataFrame:
        error = F.when(_is_hidden(), "HIDDEN_NAME").otherwise(F.col("problem"))
        return super().screen(files_df).withColumn("problem", error)

    def read(self, files_df: DataFrame) -> dict[Feed, DataFrame]:
        header = F.lit([]) if self.binding == ColumnBinding.POSITION else "header"
        paths = defaultdict(lambda: defaultdict(list))
        # Spark's reader needs a list of paths. Only this run's new file paths are collected.
        for dataset, names, file_path in files_df.select(
            "dataset", header, "file_path"
        ).collect():
            paths[dataset][tuple(names)].append((self.root / file_path).literal_path)
        feeds_with_files = [feed for feed in self.feeds if feed.name in paths]
        return {feed: self._read(feed, paths[feed.name]) for feed in feeds_with_files}

    def stream(self, feed: Feed) -> DataFrame:
        """Stream the feed's rows, mapping columns by position and adding `source_file`."""
        path_glob = f"{(self.root / feed.name).literal_path}/[!_.]*.[cC][sS][vV]"
        reader = self.root.spark.readStream.options(
            maxFileAge=ANY_FILE_AGE, header=True
        )
        df = reader.csv(path_glob, feed.schema, enforceSchema=not self.check_headers)
        return df.withColumn(
            SOURCE_FILE, self._delivery_path(F.col("_metadata.file_path"))
        )

    def _files(self) -> DataFrame:
        def list_feed_files(feed: Feed) -> DataFrame:
            entries_df = (
                (self.root / feed.name)
                .entries()
                .filter(F.col("name").rlike(r"(?i)\.csv\z"))
            )
            path = F.concat(F.lit(f"{feed.name}/"), "name")
            return entries_df.select(
                path.alias("file_path"), F.lit(feed.name).alias("dataset")
            )

        return union_all(map(list_feed_files, self.feeds))

    def _with_headers(self, files_df: DataFrame) -> DataFrame:
        """Add each delivery's `header`, or null if its part files have different headers."""
        files_df = materialize(files_df, "new-files")
        paths = files_df.filter(~_is_hidden()).select("file_path").collect()
        lines_df = self.root.spark.read.text(
            [(self.root / path).literal_path for (path,) in paths]
        )
        line_order = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        headers_df = (
            lines_df.select("value", "_metadata.file_path", line_order.alias("place"))
            .filter(csv.has_text(F.col("value")))
            .groupBy("file_path")
            .agg(csv.parse_header_names(F.min_by("value", "place")).alias("header"))
        )
        common_header = F.when(
            F.min("header") == F.max("header"), F.min("header")
        ).alias("header")
        delivery_path = self._delivery_path(F.col("file_path")).alias("file_path")
        return files_df.join(
            headers_df.groupBy(delivery_path).agg(common_header), "file_path", "left"
        )

    def _read(self, feed: Feed, paths_by_header: dict[tuple, list[str]]) -> DataFrame:
        """Read a feed with one scan per distinct header, or one in total for positional binding."""
        columns = self._columns(
            feed, (name for header in paths_by_header for name in header)
        )
        source_cols = self._source(self._delivery_path(F.col("_metadata.file_path")))

        def read_csv(header: tuple, paths: list[str]) -> DataFrame:
            reader = self.root.spark.read.option("header", True)
            if not header:
                df = reader.csv(
                    paths, feed.schema, enforceSchema=not self.check_headers
                )
                return df.select("*", *source_cols)
            df = reader.csv(
                paths, ", ".join(f"_{index} string" for index in range(len(header)))
            )
            fields = {
                name: F.col(f"_{header.index(name)}")
                for name in columns
                if name in header
            }
            return df.select(
                *(field.alias(name) for name, field in fields.items()), *source_cols
            )

        return union_all(read_csv(*group) for group in sorted(paths_by_header.items()))

    def _delivery_path(self, uri: Column) -> Column:
        """Return the root-relative path of the delivery that a file URI belongs to."""
        feed_pattern = "|".join(feed.name for feed in self.feeds)
        path = F.regexp_extract(
            uri, rf".*/((?:{feed_pattern})/[^/]*\.(?i:csv))(?:/|\z)", 1
        )
        return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True, eq=False)
class TableLanding(Landing):
    """A landing table with one row per file: its root-relative `file_path` and its `content`.

    Suited to large numbers of small files, since discovery and parsing both run in Spark tasks.
    """

    landing_files: DataFrame

    def read(self, files_df: DataFrame) -> dict[Feed, DataFrame]:
        """Parse the files of all feeds in one pass and materialize the parsed fields."""
        by_name = self.binding != ColumnBinding.POSITION
        contents_df = self._contents(files_df)
        header_cols = ["header"] if by_name else []
        lines_df = csv_text.parse_data_lines(
            csv_text.with_headers(contents_df) if by_name else contents_df, *header_cols
        )
        lines_df = materialize(lines_df.drop("line", "line_no"), "landed-lines")

        def select_feed_rows(feed: Feed) -> DataFrame:
            get_field = (
                csv_text.field_by_name
                if by_name
                else partial(csv_text.field_by_position, feed)
            )
            columns = self._columns(feed, self._header_names(files_df, feed))
            fields = [get_field(name).alias(name) for name in columns]
            return _filter_by_feed(lines_df, feed).select(
                *fields, *self._source(F.col("file_path"))
            )

        datasets = {
            dataset for (dataset,) in files_df.select("dataset").distinct().collect()
        }
        return {
            feed: select_feed_rows(feed) for feed in self.feeds if feed.name in datasets
        }

    def _files(self) -> DataFrame:
        return filter_feed_files(self.landing_files, self.feeds).select(
            "file_path", "dataset"
        )

    def _with_headers(self, files_df: DataFrame) -> DataFrame:
        contents_df = self._contents(materialize(files_df, "new-files"))
        return csv_text.with_headers(contents_df).select(
            "file_path", "dataset", "header"
        )

    def _contents(self, files_df: DataFrame) -> DataFrame:
        """Look up file contents. Spark broadcasts a small, materialized input to avoid a shuffle."""
        contents_df = filter_feed_files(self.landing_files, self.feeds)
        return contents_df.join(files_df.select("file_path"), "file_path", "left_semi")

    def _header_names(self, files_df: DataFrame, feed: Feed) -> list[str]:
        if self.binding != ColumnBinding.ALL_NAMED:
            return []
        names_df = (
            _filter_by_feed(files_df, feed).select(F.explode("header")).distinct()
        )
        # Collect enough names to exceed MAX_COLUMNS even after reserved names are removed.
        return [name for (name,) in names_df.limit(MAX_COLUMNS + 3).collect()]


def _filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(F.col("dataset") == feed.name)


def _is_hidden() -> Column:
    return F.col("file_path").rlike("/[_.]")
