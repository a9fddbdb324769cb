"""Tests for language identification on held-out text. The languages and texts are synthetic."""

import random
from itertools import permutations

import numpy as np
import pytest

from shopstrata.llm import queries
from shopstrata.llm.language_id import LanguageIdentifier, build_code_matrix
from tests.llm.corpus import (
    documents,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

SYLLABLES = [consonant + vowel for consonant in "bdklmnrstж" for vowel in "aeiouä"]
LANGUAGES = {
    f"l{n}": " ".join(random.Random(n).sample(SYLLABLES, 15)) for n in range(9)
}


def generate_text(lang, seed, num_words=40):
    return generate_prose((lang, seed), num_words, LANGUAGES[lang])


def learn(spark, rows):
    return LanguageIdentifier.fit(
        with_clashing_columns(documents(spark, rows, "lang string"))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(lang, seed), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    rows += [(seed, generate_text("l0", seed), "l0") for seed in range(100)]
    return learn(
        spark, [*rows, (None, None, "l1"), (1, "123", "none"), (2, "unmarked", None)]
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (9, 12), (100, 20)]
)
def test_code_matrix_meets_min_hamming_distance_and_has_no_constant_columns(
    languages, distance
):
    code_matrix = build_code_matrix(languages)
    distances = (code_matrix[:, None] != code_matrix).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        distances.min() >= distance
        and (np.abs(code_matrix.sum(axis=0)) < languages).all()
    )


def test_classifies_unseen_texts_and_marks_edge_cases_undetermined(spark, model):
    rows = [(None, generate_text(lang, "new"), lang) for lang in LANGUAGES]
    rows += [
        (
            1,
            generate_text("l1", "start", 3000) + generate_text("l2", "rest", 100_000),
            "l2",
        )
    ] * 2
    rows += [(2, text, "und") for text in (None, "", " \n", "12 + 3 = \U0001f600")]
    predictions = model.predict(
        with_clashing_columns(documents(spark, [row[:2] for row in rows]))
    )
    expected = [(doc_id, lang, lang == "und") for doc_id, _, lang in rows]
    assert model.languages == sorted(LANGUAGES)
    assert_same_rows(predictions.select("doc_id", "lang_pred", "ambiguous"), expected)
    assert all(0 <= row.score <= 1 for row in predictions.collect())


def test_flags_mixed_language_texts_as_ambiguous(spark, model):
    pairs = list(permutations(LANGUAGES, 2))
    texts = [
        f"{generate_text(main, 'a', 300)} {generate_text(other, 'b', 200)}"
        for main, other in pairs
    ]
    predictions = model.predict(documents(spark, enumerate(texts))).collect()
    assert all(row.ambiguous and row.score < 0.75 for row in predictions)
    assert all(row.lang_pred in pairs[row.doc_id] for row in predictions)


def test_decoding_corrects_a_few_classifier_errors(model):
    log_odds = model.log_odds.copy()
    log_odds[:, :3] *= -1
    corrupted_model = LanguageIdentifier(
        model.languages, model.codewords, model.trust, log_odds
    )
    assert [
        corrupted_model.decode(generate_text(lang, "new"))[0] for lang in LANGUAGES
    ] == list(LANGUAGES)


def test_flags_indistinguishable_languages_and_breaks_ties_by_name(spark):
    rows = [
        (1, generate_text("l0", 1), "twin b"),
        (2, generate_text("l0", 1), "twin a"),
    ]
    predictions = learn(spark, rows).predict(
        documents(spark, [(3, generate_text("l0", 2))])
    )
    assert_same_rows(predictions, [(3, "twin a", 0.5, True)])


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ("und", 0.0, True)), ([(1, "ta", "only")], ("only", 1.0, False))],
)
def test_handles_fewer_than_two_languages(spark, rows, verdict):
    assert_same_rows(
        learn(spark, rows).predict(documents(spark, [(5, "word")])), [(5, *verdict)]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert model.predict(documents(spark, [])).collect() == []


def test_held_out_sample_accuracy_meets_threshold(spark, sample):
    langs = dict(sample_rows(sample, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, sample).filter("held_out").collect()
    assert (
        len(rows) > 200
        and np.mean([row.lang_pred == langs[row.doc_id] for row in rows]) >= 0.98
    )
