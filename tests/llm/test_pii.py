"""Test PII detection. All names, addresses, numbers and secrets here are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    executed_plan,
    random_text,
    table,
)
from tickloom.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    fit_span_classifier,
    redact,
)
from tickloom.llm.pii_labelers import KINDS, LABELERS, SPAN_FEATURES

REDACTIONS = {
    "😀 Write to a.b@mail.example.com.": "😀 Write to <EMAIL>.",
    "or to jo [at] example [dot] org": "or to <EMAIL>",
    "﻿from 10.0.0.255﻿, not 10.0.0.256": "﻿from <IP>﻿, not 10.0.0.256",
    "paid with 4111 1111 1111 1111!": "paid with <CARD>!",
    "her card 378282246310005 too": "her card <CARD> too",
    "IBAN DE00123456780000000001": "IBAN <ACCOUNT>",
    "ring +1 (202) 555-0143 now": "ring <PHONE> now",
    "ring (202) 555-0143 now": "ring <PHONE> now",
    "call me at 5550143 now": "call me at <PHONE> now",
    "SSN: 123-45-6789": "SSN: <NATIONAL_ID>",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
    "Contact Maria Garcia or Dr. Quux today": "Contact <NAME> or Dr. <NAME> today",
    "my name is Zorblat Quux": "my name is <NAME>",
    "she lives at 12 Example Street now": "she lives at <ADDRESS> now",
}
PII_FREE_TEXTS = [
    "The General Public License applies in New Zealand.",
    "About 5550143 people, on 2024-01-30, paid 1 000 000 000.",
    "See commit 0123456789abcdef0123456789abcdef and order 1234567812345678.",
    "Maria Maria Maria Maria",
]


def strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find strictly formatted email, IP, card and phone spans using reference regexes."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(x, 10)) for x in luhn_terms) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_classifier(
        make_documents(spark, [*REDACTIONS, *PII_FREE_TEXTS, *EDGE_CASE_TEXTS])
    )


def test_spans_marked_certain_match_reference_regexes(spark, model):
    rng = random.Random(12)
    fragments = [*"..--  @@++()_aé😀\n", "0", "1", "25", "0255", "256", "1.2", "b.c"]
    fragments.append("4111111111111111")
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(1500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.1.1.1.2.2.2.2",
        "+1.202.55.50.143",
        *EDGE_CASE_TEXTS,
    ]
    result_df = detect_pii(make_documents(spark, texts), model)
    assert not re.search("Python|Arrow|Exchange", executed_plan(result_df))
    detected_kinds = set()
    for row in result_df.collect():
        certain_spans = sorted(tuple(span)[:3] for span in row.spans if span.certain)
        assert certain_spans == sorted(strict_spans(row.text)), row.text
        detected_kinds.update(kind for kind, _, _ in certain_spans)
    assert len(detected_kinds) == 4


@pytest.mark.parametrize("trained", [True, False])
def test_redacts_pii_and_preserves_clean_text(spark, model, trained):
    cases = REDACTIONS | {text: text for text in PII_FREE_TEXTS + EDGE_CASE_TEXTS}
    cases["+1 202 555.1.2.3@x.org and more"] = "<PHONE> and more"
    model = model if trained else fit_span_classifier(make_documents(spark, []))
    rows = collect_by_id(redact(make_documents(spark, list(cases)), model))
    assert [rows[doc_id].text for doc_id in range(len(cases))] == list(cases.values())


def test_long_texts_avoid_stack_overflow_and_quadratic_time(spark, model):
    clean_texts = [
        "1 " * 300_000,
        "a" * 500_000 + " @",
        random_text(random.Random(13), 100_000),
    ]
    texts = [*clean_texts, "é 1.2.3.4;" * 20_000, "a@b" + ".c" * 10**5]
    rows = collect_by_id(redact(make_documents(spark, texts), model))
    assert [rows[doc_id].text for doc_id in range(5)] == [
        *clean_texts,
        "é <IP>;" * 20_000,
        "<EMAIL>",
    ]


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(14)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], size=(100_000, 1))
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates, _ = estimate_reliabilities(
        patterns, counts, np.full(5, 0.7), belief_share=0
    )
    np.testing.assert_allclose(estimates, accuracies, atol=0.01)


def test_fitting_updates_priors_regardless_of_corpus_size(spark):
    texts = ["order of card 4111 1111 1111 1111", "call (202) 555-0143"]
    small_model, large_model = (
        fit_span_classifier(make_documents(spark, texts * n)) for n in (1, 200)
    )
    priors = {labeler.name: labeler.belief for labeler in LABELERS}
    assert small_model.reliabilities["catalogue_cue"] < priors["catalogue_cue"] - 0.2
    assert small_model.reliabilities["phone_cue"] > priors["phone_cue"]
    assert small_model.reliabilities["surname"] == priors["surname"]
    np.testing.assert_allclose(small_model.vote_weights, large_model.vote_weights)


def test_collected_vote_pattern_count_is_bounded():
    for kind in KINDS:
        assert (
            sum(kind in labeler.kinds.split() for labeler in LABELERS)
            + len(SPAN_FEATURES)
            <= 15
        )


def test_handles_empty_input_and_column_name_collisions(spark, model):
    docs = table(
        spark, [("a@b.org", 1, 2, 3)] * 2, "text string, spans int, kind int, count int"
    )
    assert [len(row.spans) for row in detect_pii(docs, model).collect()] == [1, 1]
    assert (
        redact(docs, fit_span_classifier(docs)).collect() == [("<EMAIL>", 1, 2, 3)] * 2
    )
    assert detect_pii(docs.limit(0), model).collect() == []
