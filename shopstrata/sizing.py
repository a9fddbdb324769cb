"""Tune task and partition sizing based on input size. Tuning does not affect results."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shopstrata.session import using_defaults

# Feed rows are narrow and compress about 10x, so a 16 MiB split holds about two million rows.
TASK_BYTES = 2**24
MAX_PARTITIONS = 2**15
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_changes: dict[SparkSession, ExitStack] = {}


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files from plan statistics, without scanning data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (node for node in nodes if node.nodeName() == "LogicalRelation")
    return sum(
        int(str(relation.computeStats().sizeInBytes())) for relation in relations
    )


@contextmanager
def bounded_tasks(*inputs: DataFrame, tasks_per_partition: int = 1) -> Iterator[None]:
    """Temporarily cap task size so that the task count scales with the input size.

    Caps the file split size even if the session configures a larger one, raises the shuffle
    partition count if it is too low, and prevents AQE from coalescing into large partitions.
    Contexts may overlap, including across threads. The original session settings are restored
    when the last context exits.
    """
    spark = inputs[0].sparkSession
    estimated_tasks = sum(map(input_bytes, inputs)) / TASK_BYTES
    if estimated_tasks <= 1:
        yield
        return
    num_partitions = min(
        math.ceil(estimated_tasks / tasks_per_partition), MAX_PARTITIONS
    )
    with _lock:
        if not _active_contexts[spark]:
            _changes[spark] = _use_small_tasks(spark)
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))),
        )
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _changes.pop(spark).close()


def _use_small_tasks(spark: SparkSession) -> ExitStack:
    """Apply task size limits and return an ExitStack that restores the settings on close."""
    defaults = {
        SHUFFLE_PARTITIONS_KEY: spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        MAX_PARTITION_BYTES_KEY: str(TASK_BYTES),
        ADVISORY_PARTITION_SIZE_KEY: str(TASK_BYTES),
    }
    stack = ExitStack()
    stack.enter_context(using_defaults(spark, defaults))
    stack.callback(
        spark.conf.set, SHUFFLE_PARTITIONS_KEY, defaults[SHUFFLE_PARTITIONS_KEY]
    )
    for config_key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY):
        stack.enter_context(_cap_at_task_bytes(spark, config_key))
    return stack


@contextmanager
def _cap_at_task_bytes(spark: SparkSession, config_key: str) -> Iterator[None]:
    """Temporarily cap a byte-size setting at `TASK_BYTES`.

    A cluster setting tuned for wide rows would put tens of millions of keys in one task.
    """
    original_value = spark.conf.get(config_key)
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_value
    )
    spark.conf.set(config_key, min(size, TASK_BYTES))
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
