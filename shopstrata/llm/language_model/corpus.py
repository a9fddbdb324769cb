"""Build a vocabulary and encode a corpus as blocks of word ids.

Only each block's distinct words are joined to the vocabulary, so the vocabulary can remain a
DataFrame of any size and a frequent word adds only one row per block to the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import sizes_to_offsets
from shopstrata.llm.language_model.compression import compress_ints, decompress_ints
from shopstrata.llm.tasks import batch_by_size, map_partitions, iter_rows, text_bytes
from shopstrata.operators.ranking import with_rank_counts
from shopstrata.sources.scratch import Workspace, materialize

# The empty string is the end-of-document token. As context, it marks the start of a document.
END_ID = 0
# A word's block-local code and its id are packed into one integer, with this many bits for the id.
ID_BITS = 36

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, training array<boolean>, codes binary,"
    " words array<binary>, uses array<int>"
)


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded training counts by word id.

    Ids are ordered by count, so one entry per distinct count is enough. N tokens have at most
    sqrt(2 N) distinct counts, which keeps this small enough to serialize with every task.
    """

    first_ids: np.ndarray  # the last entry is the id shared by all unknown words
    counts: np.ndarray

    @property
    def unknown_id(self) -> int:
        """The out-of-vocabulary id, equal to the number of distinct training tokens."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count for each id."""
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities over the vocabulary plus the unknown word."""
        return (self.counts_of(ids) + 1) / (self.tokens + self.unknown_id + 1)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each training `word` to its `id`.

    The end token comes first, then words by descending frequency, so common words get small ids.
    """

    table: DataFrame
    unigrams: Unigrams

    @classmethod
    def learn(cls, blocks: DataFrame) -> "Vocabulary":
        """Build a vocabulary of the training words in materialized `build_token_blocks` output."""
        entries = blocks.select(F.inline(F.arrays_zip("words", "uses"))).toDF(
            "word", "uses"
        )
        counts = (
            entries.filter("uses > 0").groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        counts = materialize(counts, "words")
        sort_key = (
            F.when(F.length("word") == 0, -(2**62))
            .otherwise(-F.col("uses"))
            .alias("rarity")
        )
        ranked = with_rank_counts(counts, F.struct(sort_key, "word"))
        table = materialize(
            ranked.select("word", F.col("rows_before").alias("id")), "vocabulary"
        )
        histogram = counts.groupBy(sort_key, "uses").count().toArrow().sort_by("rarity")
        first_ids = sizes_to_offsets(histogram["count"].to_numpy())
        return cls(
            table, Unigrams(first_ids, np.append(histogram["uses"].to_numpy(), 0))
        )

    def number(self, blocks: DataFrame) -> DataFrame:
        """Replace each block's words with the `ids` of its known words and materialize the result.

        `blocks` must be the materialized output of `build_token_blocks`.
        """
        entries = blocks.select("block", F.posexplode("words").alias("code", "word"))
        packed = F.collect_list(
            F.shiftleft(F.col("code").cast("long"), ID_BITS) + F.col("id")
        )
        ids_df = (
            entries.join(self.table, "word").groupBy("block").agg(packed.alias("ids"))
        )
        base_df = blocks.withColumn("distinct", F.size("uses")).drop("words", "uses")
        with Workspace("ids") as workspace:
            return materialize(
                base_df.join(workspace.store(ids_df), "block", "left"), "blocks"
            )


class Block(NamedTuple):
    """A batch of tokenized documents whose `codes` index a block-local `dictionary` of word ids."""

    first_document: int  # documents are numbered consecutively from this value
    doc_ids: pa.Array
    training: np.ndarray
    codes: np.ndarray
    dictionary: np.ndarray

    def documents(self) -> np.ndarray:
        """Return each token's document index within the block."""
        is_end = self.codes == 0
        return np.cumsum(is_end) - is_end

    def trigrams(self) -> np.ndarray:
        """Return three rows of ids: the current token, the previous token and the one before it."""
        ids = self.dictionary[self.codes]
        prev_ids = np.roll(ids, 1)
        return np.stack(
            [ids, prev_ids, np.where(prev_ids == END_ID, END_ID, np.roll(ids, 2))]
        )

    def training_trigrams(self) -> np.ndarray:
        """Return `trigrams` for the training documents only."""
        return self.trigrams().compress(self.training[self.documents()], axis=1)


def build_token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize and number documents, grouping them into blocks without splitting any document.

    Each `block` is keyed by its first document's number. Numbering depends on row order, so
    materialize the blocks before using them.
    """
    training_flag = F.coalesce(is_training, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), training_flag, text_bytes())
    numbered = texts.select(F.monotonically_increasing_id(), "*")
    return map_partitions(
        numbered, partial(_tokenize, block_bytes=block_bytes), _BLOCK_SCHEMA
    )


def read_blocks(
    batches: Iterator[pa.RecordBatch], unigrams: Unigrams
) -> Iterator[Block]:
    """Deserialize each row produced by `Vocabulary.number` into a `Block`."""
    for batch in batches:
        for row_idx in range(len(batch)):
            row = {name: batch[name][row_idx] for name in batch.schema.names}
            dictionary = np.full(row["distinct"].as_py(), unigrams.unknown_id)
            if row["ids"].is_valid:
                packed = row["ids"].values.to_numpy()
                dictionary[packed >> ID_BITS] = packed & 2**ID_BITS - 1
            is_training = row["training"].values.to_numpy(zero_copy_only=False)
            first_document = row["block"].as_py()
            codes = decompress_ints(row["codes"].as_py())
            yield Block(
                first_document, row["doc_ids"].values, is_training, codes, dictionary
            )


def _tokenize(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[list]:
    for rows in batch_by_size(
        iter_rows(batches), block_bytes, lambda row: len(row[-1]) + 32
    ):
        doc_nums, doc_ids, is_training, texts = zip(*rows)
        # A trailing space yields the end token on split. A leading empty text gives it code 0.
        padded = [
            b"",
            *(words + b" " if (words := text.strip()) else b"" for text in texts),
        ]
        lowercased = pc.ascii_lower(pa.array(padded, pa.binary()).view(pa.string()))
        doc_tokens = pc.ascii_split_whitespace(lowercased)
        encoded = pc.dictionary_encode(doc_tokens.flatten())
        codes, words = encoded.indices.to_numpy()[1:], encoded.dictionary.view(
            pa.binary()
        )
        training_mask = np.repeat(
            is_training, doc_tokens.value_lengths().to_numpy()[1:]
        )
        counts = np.bincount(codes[training_mask], minlength=len(words)).astype(
            np.int32
        )
        word_list = pa.ListArray.from_arrays([0, len(words)], words)
        yield [doc_nums[0]], [doc_ids], [is_training], [
            compress_ints(codes)
        ], word_list, [counts]
