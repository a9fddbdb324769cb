"""End-to-end tests of the five-stage pipeline. All documents and email addresses are synthetic."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopstrata.llm.queries import SEQUENCE_TOKENS, TOKENIZER_NAME
from shopstrata.operators.relational import create_dataframe
from shopstrata.sources.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

VALID_TEXTS = {doc_id: generate_prose(doc_id, 150) for doc_id in range(60)} | {
    60: generate_prose("long", 20_000),
    61: f"{generate_prose('a', 100)} jo [at] example [dot] org {generate_prose('b', 100)}",
}
DUPLICATE_TEXTS = {70: VALID_TEXTS[0], 71: VALID_TEXTS[60] + " end"}
REJECTED_TEXTS = {
    doc_id: generate_low_quality_text(doc_id, 150) for doc_id in range(80, 92)
} | dict(enumerate(EDGE_CASE_TEXTS, 100))
SOURCES = {60: "books", 61: "rare", 0: None}


def write_tables(spark, folder, texts):
    rows = [
        (doc_id, text, None, SOURCES.get(doc_id, "web"), len(text or ""))
        for doc_id, text in texts
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars long")
    with_clashing_columns(docs).write.parquet(str(folder / "documents.parquet"))
    labels = [
        (doc_id, int(doc_id not in REJECTED_TEXTS)) for doc_id, _ in texts if doc_id % 3
    ]
    labels_df = create_dataframe(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = [
        *(VALID_TEXTS | DUPLICATE_TEXTS | REJECTED_TEXTS).items(),
        (5, VALID_TEXTS[5]),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(scope="module")
def stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, tables), "stage")
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(stages):
    filtered, deduplicated, redacted, mixed, _ = (
        [row.doc_id for row in rows] for rows in stages
    )
    assert sorted(filtered) == sorted([*VALID_TEXTS, *DUPLICATE_TEXTS, 5])
    assert sorted(deduplicated) == sorted(redacted) == sorted(VALID_TEXTS)
    assert mixed.count(61) == 3 and set(mixed) <= set(VALID_TEXTS)
    changed = {
        row.doc_id: row.text for row in stages[2] if row.text != VALID_TEXTS[row.doc_id]
    }
    assert changed == {
        61: VALID_TEXTS[61].replace("jo [at] example [dot] org", "[EMAIL]")
    }


def test_packed_sequences_contain_every_copy_of_redacted_texts(stages):
    *_, mixed, packed = stages
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    expected = [
        token_id for row in mixed for token_id in [*tokenizer.encode(row.text).ids, 0]
    ]
    token_ids = np.frombuffer(b"".join(row.ids for row in packed), "<u4")
    assert sorted(token_ids.tolist()) == sorted(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in packed]
    assert max(plain.sequence_lengths(placements)) <= SEQUENCE_TOKENS


def test_full_run_matches_stage_by_stage_run(spark, tables, stages):
    assert_same_rows(corpus_pipeline.run(spark, tables), stages[-1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
