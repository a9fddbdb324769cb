"""Shuffle a few integers per token without creating a Spark row for each token.

A *table* here is a matrix with one column per record. Each task partitions its tables by destination
address and serializes each part into one compressed row, a *packet*. With millions of addresses,
each packet would hold a single record, so the shuffle then runs in multiple stages (hops), each of
which narrows the address range.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.llm.arrays import is_run_start
from shopstrata.llm.language_model.compression import (
    compress_ints,
    compress_deltas,
    decompress_ints,
    decompress_deltas,
)
from shopstrata.llm.tasks import batch_by_size, map_partitions, iter_rows

ENTRIES_PER_BATCH = 2**18

Batches = Iterator[pa.RecordBatch]

_PACKET_SCHEMA = "address long, size long, head binary, tail binary"


@dataclass(frozen=True)
class Route:
    """Routes records to addresses, splitting each table into at most `fan_out` packets per hop."""

    address_of: Callable[[np.ndarray], np.ndarray]
    addresses: int
    fan_out: int

    def send(
        self, df: DataFrame, build_tables: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Apply `build_tables` to each partition and split its tables into packets by `address`.

        A table's first row is delta-encoded, so it should change slowly. All other rows must be
        non-negative.
        """
        range_size = 1
        while range_size * self.fan_out < self.addresses:
            range_size *= self.fan_out
        packets = self._hop(df, build_tables, range_size)
        while range_size > 1:
            range_size //= self.fan_out
            packets = self._hop(rebalance_by_address(packets), _contents, range_size)
        return packets

    def _hop(self, df: DataFrame, build_tables: Callable, range_size: int) -> DataFrame:
        def encode_partition(batches: Batches) -> Iterator[Iterator[tuple]]:
            for table in build_tables(batches):
                yield zip(*_encode_packets(table, self.address_of(table) // range_size))

        return map_partitions(df, encode_partition, _PACKET_SCHEMA)


def repartition_by_address(packets: DataFrame) -> DataFrame:
    """Repartition and sort so each address's packets are contiguous within a single partition."""
    return packets.repartition("address").sortWithinPartitions("address")


def rebalance_by_address(packets: DataFrame) -> DataFrame:
    """Like `repartition_by_address`, but Spark may split a skewed address across partitions."""
    return packets.hint("rebalance", "address").sortWithinPartitions("address")


def read_packets(
    batches: Batches, batch_size: int = ENTRIES_PER_BATCH
) -> Iterator[tuple[int, Iterator]]:
    """Yield each address with its packets decoded into tables of about `batch_size` records.

    A placeholder row containing only an address yields that address even if it has no records.
    """
    for address, rows in groupby(iter_rows(batches), itemgetter(0)):
        chunks = batch_by_size(filter(itemgetter(1), rows), batch_size, itemgetter(1))
        yield address, (
            np.hstack([_decode_packet(*row[1:]) for row in chunk]) for chunk in chunks
        )


def _contents(batches: Batches) -> Iterator[np.ndarray]:
    for _, tables in read_packets(batches):
        yield from tables


def _encode_packets(table: np.ndarray, addresses: np.ndarray) -> Iterator[tuple]:
    # Addresses in one hop span a small range, and NumPy sorts narrow integer types much faster.
    offsets = addresses - addresses.min()
    order = np.argsort(offsets.astype(np.min_scalar_type(offsets.max())), kind="stable")
    for indices in np.split(order, np.flatnonzero(is_run_start(offsets[order]))[1:]):
        group = table.take(indices, axis=1)
        yield int(addresses[indices[0]]), len(indices), compress_deltas(
            group[0]
        ), compress_ints(group[1:])


def _decode_packet(size: int, head: bytes, tail: bytes) -> np.ndarray:
    return np.append(decompress_deltas(head), decompress_ints(tail)).reshape(-1, size)
