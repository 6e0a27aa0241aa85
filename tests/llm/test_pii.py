"""All names, addresses and numbers in these tests are fake."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.label_model import estimate_reliabilities, fit_logistic, sigmoid
from ledgerflow.llm.pii import PiiDetector
from ledgerflow.llm.queries import personal_data_findings
from ledgerflow.llm.spans import CONTEXT_CHARS, find_matches
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    expected_by_id,
    make_documents,
    random_text,
    write_parts,
)
from tests.support.results import as_multiset


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits(text)))
    )
    return 13 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


HIGH_CONFIDENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def certain_findings(text: str) -> tuple:
    spans_per_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PATTERNS.items()
    ]
    return (
        *map(len, spans_per_kind),
        sha256(",".join(sum(spans_per_kind, [])).encode()).hexdigest(),
    )


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "1.",
        "0255.",
        "256",
        "7",
        "4111 1111 1111 1111",
        "+49",
        " ",
        "-",
        "(",
        "a_",
        "@b.c",
        "@",
        "🎲",
        "\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=50))) for n in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, f"{LONG_TEXT} last@example.org"),
        (-2, "é a@b.c 10.0.0.1 " * 3000),
    ]
    # Long runs that could cause catastrophic backtracking or a stack overflow in the regex engine.
    pathological_rows = [
        (-3, "1" * 500_000),
        (-4, "1 " * 200_000),
        (-5, "a" * 500_000 + " @"),
    ]
    write_parts(
        tmp_path / "documents.parquet", make_documents(rows + pathological_rows)
    )
    findings_df = personal_data_findings(spark, str(tmp_path)).drop("spans")
    assert as_multiset(findings_df) == expected_by_id(
        rows, certain_findings
    ) + expected_by_id(pathological_rows, lambda _: certain_findings(""))
    assert not re.search(
        "Python|Arrow|Exchange",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_classifier_redacts_on_labeler_agreement_and_preserves_non_pii(corpus):
    cases = {
        "Dear Anna Schmidt, call (555) 010-0199.": "Dear [NAME], call [LOCAL_PHONE].",
        "🎲 SSN: 123-45-6789 and x@example.org": "🎲 SSN: [NATIONAL_ID] and [EMAIL]",
        "iban DE89 3704 0044 0532 0130 00, lives at 12 Made Up Street": "iban [IBAN], lives at [ADDRESS]",
        "+1 192.168.100.200 end": "[PHONE] end",
    }
    non_pii_texts = [
        "the Apache License",
        "Saint John Hotel",
        "invoice 000-45-6789",
        "order 1234567890123456",
    ]
    cases |= {text: text for text in [*non_pii_texts, random_text(1), "", None]}
    docs_df = corpus([(None, text) for text in cases] * 5)
    detector = PiiDetector.fit(docs_df)
    redacted_df = detector.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert as_multiset(redacted_df.select("text", "spans")) == as_multiset(
        [(text, "spans") for text in cases.values()] * 5
    )
    name_reliabilities = detector.classifiers["name"].reliabilities
    assert name_reliabilities["known"] < name_reliabilities["known_family"]


def test_redacts_both_phone_numbers_after_one_context_keyword(corpus):
    docs_df = corpus([(1, "call 030 1234567 or 040 7654321")])
    assert (
        PiiDetector.fit(docs_df).redact(docs_df).first().text
        == "call [LOCAL_PHONE] or [LOCAL_PHONE]"
    )


def test_context_window_includes_adjacent_matches(corpus):
    rng, pattern = Random(0), "[0-9]|x+"
    texts = [
        "7" * 120,
        *(
            "".join(rng.choices(["1", "23", " ", "🎲", "x" * 30, "-" * 47], k=n))
            for n in range(60)
        ),
    ]
    matches_df = corpus(list(enumerate(texts))).select(
        "text", find_matches(F.col("text"), pattern)
    )
    for text, spans in matches_df.collect():
        contexts = [
            (text[: match.start()], text[match.end() :])
            for match in re.finditer(pattern, text)
        ]
        expected = [
            (before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS])
            for before, after in contexts
        ]
        assert [(span.before, span.after) for span in spans] == expected


def test_handles_empty_corpus(corpus):
    docs_df = corpus([])
    assert PiiDetector.fit(docs_df).find(docs_df).collect() == []


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (100_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((100_000, 4)) < accuracies, 1, -1)
        * (rng.random((100_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities, positive_probs = estimate_reliabilities(
        patterns, counts, np.full(len(counts), np.nan)
    )
    assert reliabilities == pytest.approx(accuracies, abs=0.02)
    weights = fit_logistic(patterns, positive_probs, counts, np.zeros(4))
    assert sigmoid(patterns @ weights) == pytest.approx(positive_probs, abs=0.01)
