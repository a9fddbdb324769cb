"""Test sequence encodings, and the trigram model against a reference. Short texts are synthetic."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.fs
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstrata.llm import queries
from shopstrata.llm.language_model.compression import compress_deltas, decompress_deltas
from shopstrata.llm.language_model.elias_fano import EliasFano, Quantised
from shopstrata.llm.language_model.model import TrigramModel
from shopstrata.llm.language_model.shards import ModelSettings
from shopstrata.llm.language_model.trie import Level, Trie
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)

# Small limits force many blocks, shards and hops, and turn a frequent bigram into a hot key.
SMALL_SHARD_SETTINGS = ModelSettings(
    prior=5, bits=16, block_bytes=4000, shard_tokens=1500, fan_out=3
)
TEXTS = [
    *(generate_prose(seed, 150) for seed in range(40)),
    " ".join(f"{word} of the" for word in generate_prose("crowded", 900).split()),
    "the " * 2000,
    *EDGE_CASE_TEXTS,
]


def assert_scores(rows, texts, reference_model, tolerance):
    assert sorted(map(str, (row.doc_id for row in rows))) == sorted(
        str(doc_id) for doc_id, _ in texts
    )
    for row in rows:
        n_tokens, n_known, base_score, score = reference_model.describe(
            dict(texts)[row.doc_id]
        )
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, abs=tolerance * n_tokens)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=400))
def test_elias_fano_round_trip_and_successor_search(numbers):
    values = np.sort(numbers)
    sequence = EliasFano.encode(values)
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 2**55]]
    )
    indices, is_match = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**50), 2**50), min_size=1))
def test_delta_compression_round_trip(numbers):
    assert decompress_deltas(compress_deltas(np.array(numbers))).tolist() == numbers


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 100_000))
    sequence = EliasFano.encode(values)
    assert (
        8 * (sequence.low.nbytes + sequence.high.nbytes) / len(values)
        < np.log2(1000) + 2.1
    )


def test_quantisation_error_is_at_most_one_step():
    values = np.random.default_rng(0).normal(size=5000)
    decoded = Quantised.encode(values, bits=8)[np.arange(len(values))]
    assert np.abs(decoded - values).max() <= np.ptp(values) / 255


def test_trie_level_lookup_matches_on_parent_and_word():
    nodes = [(0, 0), (0, 3), (2, 0), (2, 1), (3, 5)]
    level = Level.build(*np.array(nodes).T, parent_count=5)
    lookup_keys = [(parent, word) for parent in range(5) for word in range(12)]
    expected = [nodes.index(key) if key in nodes else -1 for key in lookup_keys]
    assert level.find(*np.array(lookup_keys).T).tolist() == expected


def test_trie_round_trip_through_unmounted_storage(tmp_path, monkeypatch):
    filesystem = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    monkeypatch.setattr(
        f"{Trie.__module__}._file_system", lambda uri: (filesystem, uri)
    )
    parents = np.array([0, 0, 2])
    words = np.array([1, 7, 4])
    indices = np.arange(3)
    level = Level.build(parents, words, 3)
    values = Quantised.encode(-words / 2, bits=8)
    Trie(*[level] * 3, *[values] * 3).save("shard")
    loaded_trie = Trie.open("shard")
    assert loaded_trie.trigrams.find(parents, words).tolist() == indices.tolist()
    assert (
        loaded_trie.trigram_probabilities[indices].tolist() == values[indices].tolist()
    )


def test_sharded_model_scores_match_reference(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "of the unheard")]
    docs = with_clashing_columns(documents(spark, rows))
    model, scores = TrigramModel.fit_and_score(
        docs, F.col("doc_id") % 5 != 4, SMALL_SHARD_SETTINGS
    )
    train_texts = [text for doc_id, text in rows[:-1] if doc_id % 5 != 4]
    reference_model = plain.TrigramModel(
        train_texts, SMALL_SHARD_SETTINGS.prior, SMALL_SHARD_SETTINGS.prior_growth
    )
    assert_scores(scores.collect(), rows, reference_model, tolerance=2e-4)
    assert len(model.sharding.crowded.keys) == 2
    assert (
        len(list(Path(model.folder.partition(":")[2]).iterdir()))
        == model.sharding.shards
        > 5
    )

    unseen_rows = [
        (1, generate_prose("long", 50_000)),
        (2, "never seen of the the the"),
        (3, None),
    ]
    assert_scores(
        model.score(documents(spark, unseen_rows)).collect(),
        unseen_rows,
        reference_model,
        tolerance=2e-4,
    )


@pytest.mark.parametrize(
    "context", [("", ""), ("", "ta"), ("of", "the"), ("unheard", "of")]
)
def test_smoothed_probabilities_sum_to_one(context):
    model = plain.TrigramModel(TEXTS, prior=5, prior_growth=0.9)
    total = sum(
        model.probability(*context, word) for word in [*model.vocabulary, "unheard"]
    )
    assert total == pytest.approx(1)


@pytest.mark.parametrize(
    "rows", [[], [(1, "two words"), (2, None)]], ids=["empty", "untrained"]
)
def test_handles_empty_training_set(spark, rows):
    _, scores = TrigramModel.fit_and_score(documents(spark, rows), F.lit(False))
    assert_scores(scores.collect(), rows, plain.TrigramModel([], 1, 1), tolerance=0)


def test_sample_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, sample
):
    texts = sample_rows(sample, "documents", "doc_id", "text")
    train_texts = [
        text for doc_id, text in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    reference_model = plain.TrigramModel(
        train_texts, ModelSettings.prior, ModelSettings.prior_growth
    )
    rows = queries.language_model_scores(spark, sample).collect()
    assert_scores(rows, texts, reference_model, tolerance=5e-3)
    assert {row.train_tokens for row in rows} == {reference_model.contexts[()]}
    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == len(texts) - len(train_texts)
    assert np.median([row.score - row.base_score for row in held_out]) > 0
