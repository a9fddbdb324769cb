"""Test substring deduplication against a brute-force reference. All short texts are synthetic."""

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm import queries
from shopstrata.llm.repeats.burrows_wheeler import (
    build_bounded_lcp_array,
    build_suffix_array,
    to_symbols,
)
from shopstrata.llm.repeats.passages import remove_repeats
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)

small_alphabet_bytes = st.text("ab\0", max_size=150).map(str.encode)


def collect_results(df):
    return [
        (
            row.doc_id,
            (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept)),
        )
        for row in df.collect()
    ]


@settings(deadline=None, database=None)
@given(
    small_alphabet_bytes | st.binary(max_size=40).map(lambda text: text * 4),
    st.integers(1, 30),
)
def test_suffix_array_and_bounded_lcp_array_match_reference(text, max_lcp):
    symbols = to_symbols(text)
    suffix_array = build_suffix_array(symbols)
    suffixes = sorted(text[start:] for start in range(len(text) + 1))
    assert [text[start:] for start in suffix_array] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    actual_lcp = build_bounded_lcp_array(symbols[suffix_array - 1], max_lcp)
    assert actual_lcp.tolist() == [min(length, max_lcp) for length in expected_lcp]


def test_injected_duplicates_and_edge_cases_match_reference(spark):
    passage = generate_prose("shared", 80)
    long_text = generate_prose("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage}>",
        f"[{passage[:99]}] ({passage[200:300]})",
        passage[300:350],
        passage[350:400],
        "é" * 300,
        "ab" * 200 + passage + "ab" * 200,
        long_text,
        long_text[:70_000] + "!" + long_text[70_000:],
        passage[:100],
    ]
    texts_by_id = {7 * i - 20: text for i, text in enumerate(texts)}
    rows = [*reversed(texts_by_id.items()), (29, texts_by_id[29]), (None, passage)]
    actual = collect_results(
        remove_repeats(with_clashing_columns(documents(spark, rows)))
    )
    expected = plain.remove_repeated_spans(texts_by_id, 100) | {
        None: (len(passage), [], passage.encode())
    }
    assert len(actual) == len(rows)
    assert all(result == expected[doc_id] for doc_id, result in actual)


@pytest.mark.parametrize(("length", "key_bytes"), [(2, 10**5), (12, 10**5), (16, 60)])
def test_handles_two_letter_alphabet_with_frequent_anchors(spark, length, key_bytes):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(120))) for doc_id in range(80)
    }
    actual = remove_repeats(documents(spark, texts.items()), length, key_bytes)
    assert dict(collect_results(actual)) == plain.remove_repeated_spans(texts, length)


def test_splits_hot_key_from_boilerplate_line_without_losing_matches(spark):
    line = generate_prose("line", 30)[:90]
    texts = {
        n: f"{generate_prose(n % 70, 12)} {line} {generate_prose(-n % 110, 12)}"
        for n in range(400)
    }
    actual = remove_repeats(documents(spark, texts.items()), key_bytes=3000)
    assert dict(collect_results(actual)) == plain.remove_repeated_spans(texts, 100)


def test_keeps_shared_passage_once_across_different_texts_with_same_id(spark):
    passage = generate_prose("shared", 40)
    rows = [(1, f"<{passage}>"), (1, f"{generate_prose('own', 300)} [{passage}]")]
    actual = collect_results(remove_repeats(documents(spark, rows)))
    assert sorted(size - len(remaining) for _, (size, _, remaining) in actual) == [
        0,
        len(passage),
    ]


def test_sample_matches_reference(spark, sample):
    expected = plain.remove_repeated_spans(
        dict(sample_rows(sample, "documents", "doc_id", "text")), 100
    )
    assert {
        row[0]: row[1:] for row in queries.repeated_passages(spark, sample).collect()
    } == {
        doc_id: (
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in expected.items()
    }


@pytest.mark.parametrize(
    "texts", [{}, {1: generate_prose(1, 100)}], ids=["no documents", "no repeats"]
)
def test_handles_input_without_repeats(spark, texts):
    actual = remove_repeats(documents(spark, texts.items()))
    assert dict(collect_results(actual)) == plain.remove_repeated_spans(texts, 100)
