"""Tests for two-stage language identification on synthetic languages and edge cases."""

import random

import numpy as np
import pytest

from cupel.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    extract_ngram_features,
)
from tests.support import make_df

# Synthetic languages: those in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk ter lig hed af".split(),
    "no": "sk ter lig hed av".split(),
    "sv": "sk ter lig hed och".split(),
    "es": "do que ra mi ción".split(),
    "pt": "do que ra mi ção".split(),
    "xx": "ку ра ни".split(),
}


def prose(language: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, prose(language, seed))
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [("da", prose("da", 0))] * 300 + [
        (None, "text"),
        ("zz", None),
        ("zz", "123"),
    ]
    return fit_language_model(
        make_df(spark, "lang string, text string", rows), texts_per_language=40
    )


def test_model_groups_families_and_distinguishes_related_languages(model):
    assert model.families.classes == [["da", "no", "sv"], ["es", "pt"], ["xx"]]
    assert model.weights.shape[1] == 3 + 3 + 1
    held_out = [
        (lang, prose(lang, -seed)) for lang in SYLLABLES for seed in range(1, 40)
    ]
    assert all(model.predict(text)[0] == lang for lang, text in held_out)


def test_prediction_uses_full_text(model):
    assert model.predict(f"{prose('es', 1, 2000)} {prose('sv', 1, 60_000)}")[0] == "sv"
    _, values = extract_ngram_features(prose("sv", 1, 60_000))
    assert np.linalg.norm(values) == pytest.approx(1)


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    text = prose("pt", -1)
    rows = [
        (None, text, "a"),
        (1, text, "b"),
        (2, None, "c"),
        (3, "", "d"),
        (4, "12 + 3!", "e"),
    ]
    docs_df = make_df(spark, "verdict long, text string, score string", rows).coalesce(
        1
    )
    actual = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in actual] == ["pt", "pt", "und", "und", "und"]
    assert 0.9 < actual[0].score == actual[1].score <= 1 and actual[2].score == 0
    assert filter_identified_languages(docs_df, model).collect() == rows[:2]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = make_df(spark, "lang string, text string", [(None, "words"), (None, "1")])
    model = fit_language_model(docs_df)
    assert model.predict("words") == ("und", 0)
    assert filter_identified_languages(docs_df, model).collect() == [(None, "words")]
