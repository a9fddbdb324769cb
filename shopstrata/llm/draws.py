"""Pseudorandom values hashed from row content, deterministic across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int, *columns: Column) -> Column:
    """Hash the seed and columns to a value in [0, 1), uniform across distinct column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
