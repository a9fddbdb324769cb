"""Pre-filter a large table before a join that only a few of its rows can match.

The join keys are added to a Bloom filter of bounded size, and each row is tested against it
without a shuffle. The filter has no false negatives. It does have false positives, increasingly so
as it saturates, so an exact join always follows.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.relational import quote_identifier
from shopstrata.sizing import input_bytes

# Below this size, joining all rows is faster than building a Bloom filter.
MIN_BYTES = 2**22
# Each key sets one bit in each word of one block. The bit array is at most 32 MB.
BLOOM_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 2**19
# At this many keys per block, the false positive rate is 1/8 and rises quickly toward 100%.
MAX_KEYS_PER_BLOCK = 96


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether the input is large enough for `sift` to apply a Bloom filter."""
    return input_bytes(rows) >= MIN_BYTES


def exceeds_bloom_capacity(keys: DataFrame) -> bool:
    """Return whether there are too many keys for `sift` to filter out most non-matching rows."""
    return keys.count() > MAX_KEYS_PER_BLOCK * MAX_BLOCKS


def intersect_key_hashes(
    rows: DataFrame, other_rows: DataFrame, key_hash: Column
) -> DataFrame:
    """Return the distinct key hashes present in both inputs. Only the hashes are shuffled.

    If two large inputs share few keys, the intersection fits a filter that either would saturate.
    """
    left, right = (
        df.select(key_hash.alias("hashed"), F.lit(side_bit).alias("side"))
        for df, side_bit in ((rows, 1), (other_rows, 2))
    )
    side_masks = (
        left.unionByName(right).groupBy("hashed").agg(F.bit_or("side").alias("sides"))
    )
    return side_masks.filter(F.bit_count("sides") == 2).select("hashed")


def sift(
    rows: DataFrame, keys: DataFrame, on: Sequence[Column] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, without shuffling them.

    Rows with the same key go to the same output. `keys` must contain only the key columns and
    should be materialized, since it is read more than once. The key in `rows` must have the same
    types, and is matched by column name unless `on` is given.
    """
    if not should_use_bloom_filter(rows):
        return rows, rows.limit(0)
    key_cols = [quote_identifier(name) for name in keys.columns]
    num_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    bloom_filter = F.broadcast(
        _build_bloom_filter(keys.select(F.hash(*key_cols).alias("hashed")), num_blocks)
    )

    key_hash = F.hash(*(on or key_cols))
    joined = rows.join(
        bloom_filter, F.pmod(key_hash, num_blocks) == F.col("_block"), "left"
    )
    bit_checks = (
        F.getbit(word, bit_index) == 1
        for word, bit_index in _bloom_bits(key_hash).items()
    )
    might_match = F.coalesce(reduce(and_, bit_checks), F.lit(False))
    return joined.filter(might_match).drop(
        "_block", *BLOOM_WORD_COLUMNS
    ), joined.filter(~might_match).drop("_block", *BLOOM_WORD_COLUMNS)


def split_duplicate_candidates(
    raw_rows: DataFrame, id_col: str, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into possible duplicates and definitely unique rows, by trimmed id.

    Only the ids are shuffled. The duplicate ids are stored using `materialize`.
    """
    id_counts = raw_rows.groupBy(F.trim(id_col).alias(id_col)).count()
    duplicate_ids = materialize(id_counts.filter(F.col("count") > 1).select(id_col))
    return sift(raw_rows, duplicate_ids, [F.trim(id_col)])


def split_by_ids(raw_rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows exactly into those whose trimmed id is in the materialized `ids` and the rest."""
    (id_col,) = ids.columns
    candidates, non_matches = sift(raw_rows, ids, [F.trim(id_col)])
    keyed = candidates.withColumn("_id", F.trim(id_col))
    lookup_ids = ids.toDF("_id")
    matched, false_positives = (
        keyed.join(lookup_ids, "_id", how).drop("_id") for how in ("semi", "anti")
    )
    return matched, non_matches.unionByName(false_positives)


def _build_bloom_filter(hashes: DataFrame, num_blocks: int) -> DataFrame:
    key_hash = F.col("hashed")
    one = F.lit(1).cast("long")
    words = [
        F.bit_or(F.call_function("shiftleft", one, bit_index)).alias(word)
        for word, bit_index in _bloom_bits(key_hash).items()
    ]
    # Repartition the hashes first; otherwise every task would shuffle its own full-size filter.
    block = F.pmod(key_hash, num_blocks)
    return hashes.repartition(block).groupBy(block.alias("_block")).agg(*words)


def _bloom_bits(key_hash: Column) -> dict[str, Column]:
    """Return the key's bit index in each word of its block."""
    rehashed = F.xxhash64(key_hash)
    return {
        word: F.shiftright(rehashed, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(BLOOM_WORD_COLUMNS)
    }
