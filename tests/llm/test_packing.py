"""Tests for packing plans and the text-to-sequence round trip. All short texts are synthetic."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstrata.llm import queries
from shopstrata.llm.packing.plan import (
    GROUPS,
    build_linear_groups,
    plan_by_grouping,
    plan_packing,
)
from shopstrata.llm.packing.sequences import assemble_sequences, pack_documents
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes())


def count_sequences(plan):
    return max(placement.first_sequence + placement.sequences for placement in plan)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 20))
def test_plan_places_every_piece_without_gaps(histogram, num_groups):
    placements = [
        (first_sequence + sequence, offset + copy * length, length)
        for length, first_sequence, num_sequences, num_copies, offset in plan_packing(
            histogram, 60, num_groups
        )
        for sequence in range(num_sequences)
        for copy in range(num_copies)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert max(plain.sequence_lengths(placements), default=0) <= 60
    assert {sequence for sequence, *_ in placements} == set(
        range(len(plain.sequence_lengths(placements)))
    )


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    groups = build_linear_groups({9: 1, 8: 4, 7: 2, 5: 5}, groups=4)
    assert {size: list(runs) for size, runs in groups.items()} == {
        9: [[9, 1], [8, 2]],
        8: [[8, 2], [7, 1]],
        7: [[7, 1], [5, 2]],
        5: [[5, 3]],
    }


def test_configuration_packing_is_near_optimal_where_best_fit_is_not():
    # Best fit would pair the longer pieces, using 7/6 of the optimal number of sequences.
    scale = 10**9
    histogram = {800: 3 * scale, 790: 3 * scale, 600: 7 * scale, 590: 5 * scale}
    group_size = (
        sum(histogram.values()) / GROUPS
    )  # Upper bound on the overhead of rounding up
    assert count_sequences(plan_packing(histogram, 2000)) <= 6 * scale + group_size


def test_planner_falls_back_when_configurations_leave_unfillable_gaps():
    lengths = np.random.default_rng(0).lognormal(6, 1, 5000).clip(20, 2048)
    histogram = Counter(lengths.astype(int).tolist())
    grouped_plan = plan_by_grouping(histogram, 2048, GROUPS, small_share=1 / 4)
    assert count_sequences(plan_packing(histogram, 2048)) < count_sequences(
        grouped_plan
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_tokens_of_edge_case_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, "it's <|endoftext|> é ́x", "a " * 63, "a " * 64]
    texts += [generate_prose(i, 2 * i) for i in range(40)] + [
        generate_prose("long", 70_000)
    ]
    rows = [*enumerate(texts), (12, texts[12]), (None, "no id")]
    docs = with_clashing_columns(documents(spark, rows))
    packed = pack_documents(docs, tokenizer_path(name), capacity=64, end_id=0)
    pieces = packed.collect()
    assert_same_rows(
        [[row[c] for c in PIECE_COLUMNS] for row in pieces],
        expected_pieces(rows, name, 64),
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in pieces)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_sample_packing_is_near_optimal(spark, sample):
    texts = sample_rows(sample, "documents", "doc_id", "text")
    layout = queries.packing_layout(spark, sample)
    assert_same_rows(
        layout.select(PIECE_COLUMNS),
        expected_pieces(texts, queries.TOKENIZER_NAME, 2048),
    )
    lengths = plain.sequence_lengths(
        layout.select("sequence_id", "offset", "length").collect()
    )
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(
        1.01 * sum(lengths) / 2048
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.pack_for_training(documents(spark, []), keep_ids=True).collect() == []
    )
