"""Tests for weighted source mixing. All documents are synthetic."""

from collections import Counter

import pytest

from shopstrata.llm import queries
from shopstrata.llm.mixing import Mixture, mix_sources, named_weights, plan_mix
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

DOCUMENTS_PER_SOURCE = {
    "Web": 4000,
    "books": 900,
    "code": 3,
    "Ａ": 400,
    "\U0001f600": 1,
    None: 60,
}
SOURCES = [
    source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
]
ROWS = [
    *((i, "word " * (5 + i % 10), source) for i, source in enumerate(SOURCES)),
    *((-1 - i, text, "Web") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(None, "no id", "code"), (-50, "twice", "books"), (-50, "twice", "books")],
    (-60, None, "blank"),
]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    return sizes, plain.mix_targets(sizes, weights, max_rate=3)


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(documents(spark, ROWS, "source string"))


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, queries.MIXTURE).collect()


def test_targets_are_capped_redistributed_and_met_within_tolerance(plan):
    sizes, targets = expected_targets(ROWS)
    assert len(plan) == len(ROWS) and targets["code"] == 3 * sizes["code"]
    sampled_sizes = Counter()
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.rate) < 1 and row.copies <= 3
        sampled_sizes[row.source] += row.size * row.copies
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.08)


def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    mixed = mix_sources(docs.repartition(5), queries.MIXTURE)
    assert mixed.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_same_rows(mixed.select("doc_id", "source"), expected)


def test_physical_plan_has_no_python_udfs(docs, capsys):
    mix_sources(docs, queries.MIXTURE).explain()
    physical_plan = capsys.readouterr().out
    assert not any(
        keyword in physical_plan for keyword in ("Python", "Pandas", "InArrow")
    )


def test_named_weights_respect_max_rate_when_budget_exceeds_capacity(spark):
    rows = [(1, "word " * 300_000, "long"), (2, "a b", None), (3, "c", "unwanted")]
    mixture = Mixture(named_weights({"long": 0.5, None: 2}), budget=10, max_rate=2)
    plan = plan_mix(documents(spark, rows, "source string"), mixture)
    expected = [(1, 600_000.0, 2), (2, 4.0, 2), (3, 0.0, 0)]
    assert_same_rows(plan.select("doc_id", "target", "copies"), expected)


def test_sample_matches_reference(spark, sample):
    rows = sample_rows(sample, "documents", "doc_id", "text", "source")
    sizes, targets = expected_targets(rows)
    expected = [
        (doc_id, len(plain.words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    mix = queries.source_mix(spark, sample)
    assert_same_rows(mix.select("doc_id", "size", "source_size", "target"), expected)


@pytest.mark.parametrize("operator", [plan_mix, mix_sources])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(documents(spark, [], "source string"), queries.MIXTURE).collect() == []
    )
