"""Maintain cumulative Bronze data quality results over streaming feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopstrata.feeds import Feed
from shopstrata.operators.check_suite import CheckSuite
from shopstrata.operators.checks import (
    BRONZE_DATASETS,
    build_bronze_checks,
    key_by_dataset,
)
from shopstrata.sources.locations import Location
from shopstrata.sources.tables import KeyedTable, Table
from shopstrata.streaming.sinks import build_foreach_batch_writer


class QualityCounters:
    """Persisted results of the 13 Bronze checks over all rows received so far.

    Checks are identified by list index, so changing the list requires new directories.
    """

    def __init__(self, location: Location):
        self.results = Table(location / "results")
        self._tallies = KeyedTable(location / "tallies", ["tally_id"])
        self._suite = CheckSuite(build_bronze_checks(), count_rows=True)

    def writer(
        self, feeds: Mapping[Feed, DataFrame], checkpoint: Location
    ) -> DataStreamWriter:
        """Build a single stream writer that runs the checks for all feeds.

        The state holds a count for every key ever seen, since duplicates can arrive arbitrarily
        late. A key's count is written only once it exceeds one.
        """
        counts_df = self._suite.tallies(key_by_dataset(feeds, BRONZE_DATASETS))
        filtered_df = counts_df.filter(F.isnull("key") | (F.col("marks") > 1))
        # `key` is nullable, so derive a non-null surrogate key for the upsert.
        keyed_df = filtered_df.withColumn(
            "tally_id", F.to_json(F.struct("tally", "key"))
        )
        return build_foreach_batch_writer(keyed_df, self._store, checkpoint)

    def _store(self, updates_df: DataFrame) -> None:
        """Upsert counts and refresh results. Idempotent because counts are totals, not deltas."""
        self._tallies.upsert(updates_df)
        self.results.overwrite(self._suite.results(self._tallies.read()))
