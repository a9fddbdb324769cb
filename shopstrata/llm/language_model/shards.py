"""Shard assignment, probability estimation and lookups for the trigram model.

Each n-gram order is smoothed towards the next lower one by a Dirichlet prior (MacKay and Peto, 1995):

    P(w | v)    = (count(v w)   + a(v)  * P(w))     / (count(v)   + a(v))
    P(w | u v)  = (count(u v w) + prior * P(w | v)) / (count(u v) + prior)

Trigrams are sharded by their last two words, so both numerators are available within a shard. The
second denominator depends on the bigram ending at the previous token and is applied there as a
backoff weight (Heafield et al., 2012). Each token therefore needs one lookup and no cross-shard data.
"""

from dataclasses import dataclass

import numpy as np

from shopstrata.llm.arrays import hash_rows, is_run_start
from shopstrata.llm.language_model.corpus import END_ID, Unigrams
from shopstrata.llm.language_model.elias_fano import Quantised
from shopstrata.llm.language_model.trie import Level, Nodes, Trie


@dataclass(frozen=True)
class ModelSettings:
    """Settings for smoothing, quantisation and per-task data sizes."""

    prior: float = 1000.0
    # a(v) = prior + count(v) ** prior_growth, since frequent words keep appearing in new bigrams.
    prior_growth: float = 0.9
    bits: int = 10  # per stored probability
    block_bytes: int = 7 * 2**20
    shard_tokens: int = 2**20
    fan_out: int = 512  # shard counts above this require a multi-stage shuffle


@dataclass(frozen=True)
class HotBigrams:
    """Bigrams too frequent for a single shard. Both word ids are below `id_limit`."""

    id_limit: int
    keys: np.ndarray  # id * id_limit + previous id, sorted ascending
    counts: np.ndarray

    def counts_of(self, ids: np.ndarray, prev_ids: np.ndarray) -> np.ndarray:
        """Return each bigram's training count if it is hot, or 0 otherwise."""
        counts = np.zeros(len(ids), np.int64)
        if len(self.keys):
            candidates = np.flatnonzero(np.maximum(ids, prev_ids) < self.id_limit)
            keys = ids[candidates] * self.id_limit + prev_ids[candidates]
            key_idx = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            counts[candidates] = self.counts[key_idx] * (self.keys[key_idx] == keys)
        return counts


@dataclass(frozen=True)
class Sharding:
    """Model metadata sent to every task. Each trigram is a column of (id, prev_id, prev2_id)."""

    settings: ModelSettings
    unigrams: Unigrams
    crowded: HotBigrams

    @property
    def shards(self) -> int:
        """The number of shards, each stored as one trie."""
        return self.unigrams.tokens // self.settings.shard_tokens + 1

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Assign shards by hashing the last two words, salting hot bigrams with the first word."""
        ids, prev_ids, prev2_ids = trigrams
        salt = prev2_ids * (self.crowded.counts_of(ids, prev_ids) > 0)
        return (hash_rows(ids + (salt << 32), prev_ids) >> 32) * self.shards >> 32

    def build_trie(self, trigrams: np.ndarray, counts: np.ndarray) -> Trie:
        """Build a trie from all of a shard's trigrams, summing the counts of any duplicates."""
        roots = Nodes.below(np.zeros_like(counts), trigrams[0])
        bigram_nodes = Nodes.below(roots.of_path, trigrams[1])
        trigram_nodes = Nodes.below(bigram_nodes.of_path, trigrams[2])
        ids = roots.words[bigram_nodes.parents]
        prev_ids = bigram_nodes.words
        prior = self.settings.prior

        trigram_counts = np.bincount(trigram_nodes.of_path, counts)
        local_bigram_counts = np.bincount(trigram_nodes.parents, trigram_counts)
        bigram_counts = np.maximum(
            local_bigram_counts, self.crowded.counts_of(ids, prev_ids)
        )
        bigram_probs = self._bigram_probabilities(ids, prev_ids, bigram_counts)
        # A document's first word has only the start marker as context, so use its bigram estimate.
        has_context = (prev_ids != END_ID)[trigram_nodes.parents]
        trigram_scores = (
            trigram_counts * has_context / prior + bigram_probs[trigram_nodes.parents]
        )
        value_arrays = bigram_probs, self._backoffs(ids, bigram_counts), trigram_scores
        return Trie(
            Level.build(roots.parents, roots.words, 1),
            Level.build(bigram_nodes.parents, bigram_nodes.words, len(roots.words)),
            Level.build(
                trigram_nodes.parents, trigram_nodes.words, len(bigram_nodes.words)
            ),
            *(
                Quantised.encode(np.log10(values), self.settings.bits)
                for values in value_arrays
            ),
        )

    def charges(self, trie: Trie, trigrams: np.ndarray) -> np.ndarray:
        """Return each token's contribution to its document's log10 probability."""
        # Sort into approximate trie order so adjacent lookups share traversal paths.
        order = np.argsort(trigrams[0] << 28 ^ trigrams[1])
        ids, prev_ids, prev2_ids = trigrams.take(order, axis=1)
        nodes = trie.roots.find(np.zeros_like(ids), ids)
        root_hits = np.flatnonzero(nodes >= 0)
        nodes[root_hits] = trie.bigrams.find(nodes[root_hits], prev_ids[root_hits])
        seen = np.flatnonzero(nodes >= 0)
        unseen = np.flatnonzero(nodes < 0)

        bigram_nodes = nodes[seen]
        trigram_nodes = trie.trigrams.find(bigram_nodes, prev2_ids[seen])
        hits = np.flatnonzero(trigram_nodes >= 0)
        misses = np.flatnonzero(trigram_nodes < 0)
        seen_deltas = trie.backoffs[bigram_nodes]
        seen_deltas[hits] += trie.trigram_probabilities[trigram_nodes[hits]]
        seen_deltas[misses] += trie.bigram_probabilities[bigram_nodes[misses]]

        # A bigram missing from this shard has a count of 0, unless it is a hot bigram.
        ids, prev_ids = ids[unseen], prev_ids[unseen]
        counts = self.crowded.counts_of(ids, prev_ids)
        fallback = self._bigram_probabilities(ids, prev_ids, counts) * self._backoffs(
            ids, counts
        )
        deltas = np.empty(len(order))
        deltas[order[seen]], deltas[order[unseen]] = seen_deltas, np.log10(fallback)
        return deltas

    def _bigram_probabilities(
        self, ids: np.ndarray, prev_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        context_counts = self.unigrams.counts_of(prev_ids)
        alpha = self.settings.prior + context_counts**self.settings.prior_growth
        return (counts + alpha * self.unigrams.probabilities(ids)) / (
            context_counts + alpha
        )

    def _backoffs(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.settings.prior / (counts * (ids != END_ID) + self.settings.prior)


def tally(count_table: np.ndarray) -> np.ndarray:
    """Sum counts by trigram. Each column holds a count followed by a trigram.

    At worst, a hash collision leaves a trigram's count split across several columns.
    """
    count_table = count_table.take(np.argsort(hash_rows(*count_table[1:])), axis=1)
    starts = np.flatnonzero(is_run_start(*count_table[1:]))
    aggregated = count_table.take(starts, axis=1)
    aggregated[0] = np.add.reduceat(count_table[0], starts)
    return aggregated
