"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm import queries
from shopstrata.llm.privacy.identifiers import PII_KINDS, find_literal_spans
from shopstrata.llm.privacy.personal_data import (
    find_pii,
    find_spans,
    redact,
    redact_pii,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a_@.- +(0é",
    "b.c",
    "@d.e",
    "255.",
    "256.",
    "1.2.3.4",
    "+1 555 0100",
    CARD_NUMBER,
]
OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(AT)mail(DOT)example.org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "jo.doe at example.com"),
    ("email", "jo AT example.net"),
    ("email", "jo @ example.com"),
    ("email", "jo_at_example_dot_org"),
    ("email", "jо@еxаmple.οrg"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "j​o@exam­ple.org"),
    ("email", "oﬃce [аt] example.org"),
    ("ip", "192[.]0[.]2[.]1"),
    ("ip", "one nine two dot zero dot two dot One"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four triple one 1111 double one one one 1111"),
    ("card", "4111–1111–1111–111\U0001d7cf"),
    ("phone", "plus one, two zero two, five five five, zero one four three"),
    ("phone", "+1 202 dash 555 dash 0143"),
    ("phone", "(202) 555-0143"),
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_literal_spans_match_reference_and_are_always_reported(text):
    assert find_literal_spans(text) == plain.literal_identifiers(text)
    assert [
        span for span, is_literal in find_spans(text).items() if is_literal
    ] == find_literal_spans(text)


@pytest.mark.parametrize(("kind", "disguised"), OBFUSCATED_PII)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguised):
    prefix = "\U0001f600 The ﬁrst​ of two [dot] ideas: "
    text = f"{prefix}{disguised}; three more."
    assert list(find_spans(text))[0] == (
        kind,
        len(prefix),
        len(prefix) + len(disguised),
    )
    assert redact(text) == f"{prefix}[{kind.upper()}]; three more."


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon.Then we looked at the dot on the map.",
        "Find us at example.com, or the dot com people at home.",
        "One, two, three: version 1.2.3 costs 4 plus 5, and 1.2.3.456 is no address.",
        "The order number is 4111 1111 1111 1112.",
        "Привет, это обычный текст. 你好。",
    ],
)
def test_text_without_pii_is_not_redacted(text):
    assert redact(text) is None


def test_redacts_adjacent_numeric_identifiers():
    text = "+1 (202) 555-0143 4111111111111111 5555555555554444 192.0.2.1"
    assert redact(text) == "[PHONE] [CARD] [CARD] [IP]"


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1 ", " ", "a@", "@a.b ", " at a", "one "]
)
def test_redacts_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert redact(unit * 100_000 + "; jo@example.org").endswith("; [EMAIL]")
    assert time.process_time() - start_time < 10


def test_redaction_preserves_schema_and_updates_lengths_for_edge_case_rows(spark):
    clean_rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows = clean_rows + [(None, f"é {CARD_NUMBER}", 21)] * 2
    docs = with_clashing_columns(documents(spark, rows, "n_chars long"))
    redacted = redact_pii(docs)
    assert redacted.dtypes == docs.dtypes
    expected = clean_rows + [(None, "é [CARD]", 8)] * 2
    assert_same_rows(redacted.select("doc_id", "text", "n_chars"), expected)
    spans = [[tuple(span) for span in row.spans] for row in find_pii(docs).collect()]
    assert sorted(spans) == [[]] * len(clean_rows) + [[("card", 2, 21, True)]] * 2


def test_sample_matches_reference(spark, sample):
    texts = dict(sample_rows(sample, "documents", "doc_id", "text"))
    rows = queries.personal_data(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected_spans = plain.literal_identifiers(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in expected_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))


@pytest.mark.parametrize("operator", [find_pii, redact_pii])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
