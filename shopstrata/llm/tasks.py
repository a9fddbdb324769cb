"""Helpers for running this package's Python functions on executors in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shopstrata.session import using_defaults
from shopstrata.sources.scratch import Workspace, create_scratch_folder

Item = TypeVar("Item")

# Number of rows of an Arrow batch held as Python objects at a time.
ROWS_PER_BATCH = 256
# Several copies of each text batch are held off-heap, so keep it small. Spark's default is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


@cache
def prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is configured and ship the library, once per session."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors so they don't need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that was already submitted with the application.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            name = source.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, source.read_bytes())
    scratch_dir = create_scratch_folder(spark, package_dir.name).absolute()
    target = scratch_dir / f"{scratch_dir.path.rpartition('/')[2]}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def make_batch_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create a UDF from `func`, whose arguments and result must be annotated as Arrow arrays."""
    prepare_session(spark)
    # Mark as nondeterministic so the optimizer doesn't copy the UDF into a filter and run it twice.
    return F.arrow_udf(func, result_type).asNondeterministic()


def make_row_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies `func` to each row's values, using Arrow for serialization."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (func(*row) for row in _iter_value_tuples(columns))
        chunks = [
            pa.array(chunk, arrow_type)
            for chunk in batch_by_size(results, ROWS_PER_BATCH)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return make_batch_udf(spark, process_batch, result_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns in `schema` order."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def to_record_batch(columns: Iterable[Any]) -> pa.RecordBatch:
        return pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(lambda batches: map(to_record_batch, func(batches)), schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the Arrow batches as a tuple of Python values."""
    for batch in batches:
        yield from _iter_value_tuples(batch.columns)


def batch_by_size(
    items: Iterable[Item],
    target_size: int,
    size_func: Callable[[Item], int] = lambda _: 1,
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing each batch once its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_func(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty. Use `bytes.split` to tokenize it."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return `text` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


@contextmanager
def staging_workspace(spark: SparkSession, name: str) -> Iterator[Workspace]:
    """Yield a workspace for large multi-step jobs that deletes each stored step's shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with using_defaults(spark, cleanup_conf), Workspace(name) as workspace:
        yield workspace


def _iter_value_tuples(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    columns = list(columns)
    for start in range(0, len(columns[0]), ROWS_PER_BATCH):
        yield from zip(
            *(column.slice(start, ROWS_PER_BATCH).to_pylist() for column in columns)
        )
