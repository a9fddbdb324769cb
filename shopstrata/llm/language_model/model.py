"""Train a trigram model on a full corpus and use it to score documents.

The model retains every trigram, so it grows with the corpus and is never collected or broadcast.
Its shards are stored as files in the shared folder. Counts and lookups are shuffled by shard, and
the resulting score deltas (the tokens' log probability contributions) are shuffled back by document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import hash_rows, is_run_start
from shopstrata.llm.language_model.compression import zigzag_encode, zigzag_decode
from shopstrata.llm.language_model.corpus import (
    Unigrams,
    Vocabulary,
    read_blocks,
    build_token_blocks,
)
from shopstrata.llm.language_model.parcels import (
    Batches,
    Route,
    repartition_by_address,
    read_packets,
    rebalance_by_address,
)
from shopstrata.llm.language_model.shards import (
    HotBigrams,
    ModelSettings,
    Sharding,
    tally,
)
from shopstrata.llm.language_model.trie import Trie
from shopstrata.llm.tasks import map_partitions, staging_workspace
from shopstrata.operators.relational import union_all
from shopstrata.sources.scratch import create_scratch_folder

# Limit on the number of hot bigrams. Affects only shard assignment, never the counts.
MAX_HOT_BIGRAMS = 2**20
# Score deltas are summed as integer multiples of this unit, making the sum order-independent.
SCORE_DELTA_UNIT = 2.0**-20
# Number of consecutive documents whose score deltas are routed to the same address.
DOCUMENTS_PER_RANGE = 256

_BASELINE_SCHEMA = "document long, doc_id long, trained boolean, n_tokens long, n_known long, base_score double"


@dataclass(frozen=True)
class TrigramModel:
    """A vocabulary and a folder with one trie per shard, both kept until the application ends."""

    vocabulary: Vocabulary
    sharding: Sharding
    folder: str

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        settings: ModelSettings = ModelSettings(),
    ) -> tuple["TrigramModel", DataFrame]:
        """Train on rows where `is_training` is true; return the model and scores for all rows."""
        with staging_workspace(docs.sparkSession, "blocks") as workspace:
            tokenized = workspace.store(
                build_token_blocks(docs, is_training, settings.block_bytes)
            )
            vocabulary = Vocabulary.learn(tokenized)
            blocks = vocabulary.number(tokenized)
            workspace.free(tokenized)
            unigrams = vocabulary.unigrams
            sharding = Sharding(
                settings, unigrams, _find_hot_bigrams(blocks, unigrams, settings)
            )
            model = cls(vocabulary, sharding, _write_tries(blocks, sharding))
        return model, model._score_blocks(blocks)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `trained`, `n_tokens`, `n_known`, `base_score` and `score` per row.

        Tokens are the ASCII-lowercased words of the full text plus one end token. `score` is their
        log10 probability, and `base_score` is the same under an add-one smoothed unigram model.
        Null or empty text has only the end token. Every row is scored, including duplicates and
        rows with null ids. A model trained on no rows treats all tokens as unknown and scores 0.
        Empty input returns no rows. Other columns are ignored.
        """
        with staging_workspace(docs.sparkSession, "blocks") as workspace:
            tokenized = build_token_blocks(
                docs, F.lit(False), self.sharding.settings.block_bytes
            )
            return self._score_blocks(
                self.vocabulary.number(workspace.store(tokenized))
            )

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        sharding = self.sharding
        unigrams = self.sharding.unigrams
        lookups = _route_by_shard(sharding).send(
            blocks, partial(_build_lookups, unigrams=unigrams)
        )
        # Any task can open any trie, so lookups for a hot shard can be split across tasks.
        compute_deltas = partial(
            _compute_score_deltas, sharding=sharding, folder=self.folder
        )
        deltas = _route_by_document(blocks.count(), sharding.settings).send(
            rebalance_by_address(lookups), compute_deltas
        )
        sums = map_partitions(
            repartition_by_address(deltas),
            _sum_score_deltas,
            "document long, charge long",
        )
        # Clamp at 0, since quantisation error could push a probability near 1 just above it.
        score = F.least(F.sum("charge") * SCORE_DELTA_UNIT, F.lit(0.0)).alias("score")
        baseline = map_partitions(
            blocks,
            partial(_compute_baseline_scores, unigrams=unigrams),
            _BASELINE_SCHEMA,
        )
        return baseline.join(sums.groupBy("document").agg(score), "document").drop(
            "document"
        )


def _route_by_shard(sharding: Sharding) -> Route:
    """Build a route keyed by shard, for records consisting of one value followed by a trigram."""
    fan_out = sharding.settings.fan_out
    return Route(lambda table: sharding.shard_of(table[1:]), sharding.shards, fan_out)


def _route_by_document(num_addresses: int, settings: ModelSettings) -> Route:
    """Build a route keyed by document range, for records that start with a document number."""

    def get_addresses(table: np.ndarray) -> np.ndarray:
        return hash_rows(table[0] // DOCUMENTS_PER_RANGE) % np.uint64(num_addresses)

    return Route(get_addresses, num_addresses, settings.fan_out)


def _find_hot_bigrams(
    blocks: DataFrame, unigrams: Unigrams, settings: ModelSettings
) -> HotBigrams:
    """Find and count the bigrams that are each frequent enough to fill a quarter of a shard."""
    threshold = max(settings.shard_tokens // 4, unigrams.tokens // MAX_HOT_BIGRAMS)
    id_limit = int(
        unigrams.first_ids[1:][unigrams.counts[:-1] > threshold].max(initial=0)
    )

    def count_candidate_bigrams(batches: Batches) -> Iterator[tuple]:
        for block in read_blocks(batches, unigrams):
            ids, prev_ids, _ = block.training_trigrams()
            is_candidate = np.maximum(ids, prev_ids) < id_limit
            yield np.unique_counts(
                ids[is_candidate] * id_limit + prev_ids[is_candidate]
            )

    if not id_limit:
        return HotBigrams(0, np.empty(0, np.int64), np.empty(0, np.int64))
    partial_counts = map_partitions(
        blocks, count_candidate_bigrams, "key long, uses long"
    )
    totals = partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    hot_bigrams = totals.filter(F.col("uses") > threshold).toArrow().sort_by("key")
    return HotBigrams(
        id_limit, hot_bigrams["key"].to_numpy(), hot_bigrams["uses"].to_numpy()
    )


def _write_tries(blocks: DataFrame, sharding: Sharding) -> str:
    """Write a trie for every shard, including empty ones, to a new folder and return its path."""
    spark = blocks.sparkSession
    folder = create_scratch_folder(spark, "tries").absolute().path

    def count_trigrams(batches: Batches) -> Iterator[np.ndarray]:
        for block in read_blocks(batches, sharding.unigrams):
            if block.training.any():
                trigrams = block.training_trigrams()
                yield tally(np.vstack([np.ones_like(trigrams[0]), trigrams]))

    def write_shards(batches: Batches) -> Iterator[list]:
        for shard, tables in read_packets(batches, 2 * sharding.settings.shard_tokens):
            count_table = np.empty((4, 0), np.int64)
            for table in tables:
                # A trigram can arrive from every block, so aggregate incrementally to limit memory.
                count_table = np.hstack([tally(count_table), table])
            sharding.build_trie(count_table[1:], count_table[0]).save(
                _trie_uri(folder, shard)
            )
            yield [[shard]]

    all_shards = spark.range(sharding.shards).toDF("address")
    packets = union_all(
        [_route_by_shard(sharding).send(blocks, count_trigrams), all_shards]
    )
    map_partitions(repartition_by_address(packets), write_shards, "shard long").count()
    return folder


def _trie_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard}.trie"


def _build_lookups(batches: Batches, unigrams: Unigrams) -> Iterator[np.ndarray]:
    for block in read_blocks(batches, unigrams):
        yield np.vstack([block.first_document + block.documents(), block.trigrams()])


def _compute_score_deltas(
    batches: Batches, sharding: Sharding, folder: str
) -> Iterator[np.ndarray]:
    """Look up trigrams and yield tables of document numbers and zigzag-encoded partial scores."""
    for shard, tables in read_packets(batches):
        trie = Trie.open(_trie_uri(folder, shard))
        for table in tables:
            deltas = np.rint(
                sharding.charges(trie, table[1:]) / SCORE_DELTA_UNIT
            ).astype(np.int64)
            starts = np.flatnonzero(is_run_start(table[0]))
            yield np.stack(
                [table[0, starts], zigzag_encode(np.add.reduceat(deltas, starts))]
            )


def _sum_score_deltas(batches: Batches) -> Iterator[tuple]:
    """Sum score deltas per document. Each address holds about as many documents as one block."""
    for _, tables in read_packets(batches):
        doc_nums = totals = np.empty(0, np.int64)
        for batch_doc_nums, encoded in tables:
            doc_nums, inverse_idx = np.unique_inverse(
                np.append(doc_nums, batch_doc_nums)
            )
            deltas = np.append(totals, zigzag_decode(encoded))
            totals = np.zeros_like(doc_nums)
            np.add.at(totals, inverse_idx, deltas)
        yield doc_nums, totals


def _compute_baseline_scores(batches: Batches, unigrams: Unigrams) -> Iterator[tuple]:
    for block in read_blocks(batches, unigrams):
        ends = np.flatnonzero(block.codes == 0) + 1
        starts = np.append(0, ends[:-1])
        is_known = (block.dictionary != unigrams.unknown_id)[block.codes]
        log_probs = np.log10(unigrams.probabilities(block.dictionary))[block.codes]
        yield (
            block.first_document + np.arange(len(ends)),
            block.doc_ids,
            block.training,
            ends - starts,
            np.add.reduceat(is_known, starts, dtype=np.int64),
            np.add.reduceat(log_probs, starts),
        )
