"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shopstrata.sizing import bounded_tasks
from shopstrata.sources.locations import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """A new, empty folder below `spark.checkpoint.dir` that lasts until the application ends."""
    return TemporaryFolder(_shared_folder(spark), prefix).location


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates its lineage, avoids recomputing it for each consumer, and gives the optimizer
    accurate size statistics for deciding whether to broadcast it.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, prefix))


def materialize_in_small_tasks(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize with bounded task sizes, for high-cardinality aggregations over large files."""
    with bounded_tasks(df):
        return materialize(df, prefix)


class Workspace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for df in list(self._folders):
            self.free(df)

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize the DataFrame, then delete the files of `replacing`, if given."""
        temp_dir = TemporaryFolder(_shared_folder(df.sparkSession), self._purpose)
        materialized_df = _write_and_reload(df, temp_dir.location)
        self._folders[materialized_df] = temp_dir
        if replacing is not None:
            self.free(replacing)
        return materialized_df

    def free(self, df: DataFrame) -> None:
        """Delete the files of a DataFrame materialized by this workspace."""
        self._folders.pop(df).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a materialized DataFrame until the application exits."""
        del self._folders[df]
        return df


def _write_and_reload(df: DataFrame, folder: Location) -> DataFrame:
    output_dir = folder / "rows"
    df.write.parquet(output_dir.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir.literal_path)


def _shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)
