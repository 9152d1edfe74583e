"""Test held-out accuracy and rejection on synthetic languages generated from syllables."""

import random
import string

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    random_text,
    table,
)
from tickloom.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)

LANGUAGE_SYLLABLES = [
    ("aa", "ka to mi ru se no ba li"),
    ("bb", "sch ung keit ver ach zu ein"),
    ("cc", "eau tion ier que ou ré ç"),
    ("cc", "жи ло ста пре ник ов"),
]
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def training():
    rng = random.Random(3)
    sizes = [2 ** (i % 9) for i in range(90)]
    return [
        (lang, random_text(rng, size, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for size in sizes
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(table(spark, training, LABELLED_SCHEMA), sample_size=80)


def predict_languages(spark, model, texts):
    rows = collect_by_id(identify_languages(make_documents(spark, texts), model))
    return [rows[doc_id] for doc_id in range(len(texts))]


def test_identifies_held_out_texts_across_scripts(spark, model):
    rng = random.Random(4)
    cases = [
        (lang, random_text(rng, size, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for size in (4, 30, 900)
    ]
    cases.append(("bb", random_text(rng, 300_000, LANGUAGE_SYLLABLES[1][1]).upper()))
    rows = predict_languages(spark, model, [text for _, text in cases])
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert not any(row.rejected for row in rows)
    # A single centroid averaged over both scripts would score at most 0.71.
    assert all(0.9 < row.score <= 1 for row in rows[2::3])


def test_unknown_languages_and_junk_are_rejected_but_get_predictions(spark, model):
    rng = random.Random(5)
    texts = [
        random_text(rng, 200, "wy dd ll gw ka yn ff"),
        random_text(rng, 5, "你 好 世 界"),
        "kato " * 300,
    ]
    for row in predict_languages(spark, model, texts):
        assert row.rejected and row.lang_pred in model.languages


def test_accepts_short_text_with_one_foreign_word(spark, model):
    (row,) = predict_languages(spark, model, ["kato miru seno xqzjvwxfghpdqyjwvx bali"])
    assert (row.lang_pred, row.rejected) == ("aa", False)


def test_accepts_normal_texts_when_near_duplicates_dominate_training(spark):
    rng = random.Random(6)
    syllables = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(600)
    )
    base_text, *normal_texts = (random_text(rng, 100, syllables) for _ in range(61))
    training_texts = normal_texts[:30] + [
        replace_random_words(rng, base_text, 1) for _ in range(900)
    ]
    model = fit_language_model(
        table(spark, [("aa", text) for text in training_texts], LABELLED_SCHEMA)
    )
    *known_rows, foreign_row = predict_languages(
        spark,
        model,
        [base_text, *normal_texts, random_text(rng, 150, LANGUAGE_SYLLABLES[3][1])],
    )
    assert foreign_row.rejected and not any(row.rejected for row in known_rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = predict_languages(spark, model, [None, "", " \n", "12 + 3 😀"])
    assert {(row.lang_pred, row.score, row.rejected) for row in rows} == {
        ("und", 0.0, True)
    }


def test_model_ignores_row_order_partitioning_and_invalid_rows(spark, training, model):
    rows = [*reversed(training), (None, "kato"), ("dd", None), ("dd", "42")]
    refit_model = fit_language_model(
        table(spark, rows, LABELLED_SCHEMA, partitions=1), sample_size=80
    )
    assert refit_model.languages == model.languages == ["aa", "bb", "cc"]
    np.testing.assert_allclose(refit_model.centroids, model.centroids, atol=1e-6)
    np.testing.assert_allclose(
        refit_model.least_cosines, model.least_cosines, atol=1e-5
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = fit_language_model(
        table(spark, [("y", "same"), ("x", "same")] * 50, LABELLED_SCHEMA)
    )
    assert [
        row.lang_pred for row in predict_languages(spark, tied_model, ["same", "same"])
    ] == ["x", "x"]


def test_handles_empty_tables_and_column_name_collisions(spark, model):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["kato"])[0].lang_pred == "und"
    rows = [("kato miru", "x", "y", "z"), ("", "x", "y", "z")]
    docs = table(
        spark, rows, "text string, score string, rejected string, length_class string"
    )
    first_row = identify_languages(docs, model).first()
    assert (first_row.lang_pred, first_row.rejected, first_row.length_class) == (
        "aa",
        False,
        "z",
    )
    assert drop_rejected(docs, model).collect() == rows[:1]
    assert identify_languages(docs.limit(0), model).collect() == []
