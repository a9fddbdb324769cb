"""A directory-backed queue for passing batches of rows to a streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from shopstrata.sources.landing import ANY_FILE_AGE
from shopstrata.sources.locations import Location, TemporaryFolder


class Inbox:
    """A Parquet directory with one atomically committed `handover` partition per write."""

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema

    def hand_over(self, df: DataFrame) -> None:
        """Write to a hidden staging directory, then commit all files with a single rename."""
        staging_dir = TemporaryFolder(self.location, "_writing").location / "rows"
        df.select(*self.schema.names).write.parquet(staging_dir.path)
        partitions = [
            name for name in self.location.names() if name.startswith("handover=")
        ]
        next_id = 1 + max(
            (int(name.partition("=")[2]) for name in partitions), default=0
        )
        staging_dir.move_to(self.location / f"handover={next_id}")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that includes the `handover` partition column.

        Each micro-batch reads all pending files, so a handover is never split across batches.
        """
        self.location.make_folder()
        schema = StructType([*self.schema, StructField("handover", IntegerType())])
        reader = self.location.spark.readStream.option("maxFileAge", ANY_FILE_AGE)
        return reader.schema(schema).parquet(self.location.literal_path)
