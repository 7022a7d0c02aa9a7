"""Tests for PII detection and redaction. All addresses, numbers, keys and names are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from geomart.llm.label_model import fit_label_model
from geomart.llm.pii import detect_pii, redact_pii
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_row_counts, get_physical_plan


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def baseline_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def detect_pii_texts(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = sorted(detect_pii(make_documents_df(spark, enumerate(texts))).collect())
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_base_spans_match_baseline_regexes_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@.+- ()😀é\n07",
        "a@b.c",
        "255",
        "256",
        "1.2.3",
        "0001",
        "+49 30 12",
    ]
    fragments += ["4111111111111111", "4242 4242 4242"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(1000, 4000)
    ] + edge_case_rows()
    detected_df = detect_pii(with_colliding_columns(make_documents_df(spark, rows)))
    actual = Counter(
        (row.doc_id, tuple((s.kind, s.start, s.end) for s in row.spans if s.base))
        for row in detected_df.collect()
    )
    assert actual == Counter((row[0], baseline_spans(row[1])) for row in rows)
    assert {span[0] for _, spans in actual for span in spans} == set(BASELINE_RULES)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(detected_df))


def test_classifier_adds_spans_supported_by_labeling_functions_and_ignores_lookalikes(
    spark,
):
    expected_spans_by_text = {
        "Write to jane [at] example [dot] org today.": [
            ("mailbox", "jane [at] example [dot] org")
        ],
        "Please call me on 030 1234 5678.": [("telephone", "030 1234 5678")],
        "Or try (212) 555-0147.": [("telephone", "(212) 555-0147")],
        "SSN: 123-45-6789": [("ssn", "123-45-6789")],
        "Pay into GB82 WEST 1234 5698 7654 32, please.": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "password=a1b2c3d4e5f6a7 opens it": [("secret", "a1b2c3d4e5f6a7")],
        "We met Maria Zobrik and Dr. Quell Varnish.": [
            ("person", "Maria Zobrik"),
            ("person", "Quell Varnish"),
        ],
        "It is at 12 Mill Pond Road now.": [("address", "12 Mill Pond Road")],
        "a@example.com or +1 (212) 555-0147": [
            ("email", "a@example.com"),
            ("phone", "+1 (212) 555-0147"),
        ],
    }
    non_pii_texts = [
        "Look at example.com for version 10.20.30 of 2020-01-31, under the Apache License, Version 2.0.",
        "See commit a1b2c3d4e5f6a7 and order 212-555-0147, or set password=your_secret_123.",
        "GB00 WEST 1234 5698 7654 32 fails its check, like 000-12-3456.",
        random_text(random.Random(1), 500).capitalize(),
    ]
    assert detect_pii_texts(spark, [*expected_spans_by_text, *non_pii_texts]) == [
        *expected_spans_by_text.values(),
        [],
        [],
        [],
        [],
    ]


def test_long_repetitive_texts_avoid_stack_overflow_and_quadratic_backtracking(spark):
    long_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        "1." * 20_000 + "a",
        "A" * 300_000,
        "Ab " * 100_000,
    ]
    detected = detect_pii_texts(
        spark,
        [f"{text}, x@example.org, Ab Cd" for text in long_texts]
        + ["a@b" + ".c" * 100_000],
    )
    assert [spans[-1] for spans in detected[:-1]] == [("email", "x@example.org")] * len(
        long_texts
    )
    assert len(detected[3]) == 5001 and len(detected[-1][0][1]) == 200_003


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.75, 0.58, 0.55])
    true_labels = np.where(rng.random(30_000) < 0.3, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((30_000, 5)) < accuracies, 1, -1)
        * (rng.random((30_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.zeros(len(counts), int), counts, 1)
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    predictions = model.posterior(votes, np.zeros(len(votes), int)) > 0.5
    assert (
        np.mean(predictions == (true_labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.03
    )


def test_redaction_replaces_only_pii_spans(spark):
    rows = [(1, "😀 a@b.cc, +1 212 555 0147!")] * 2 + [
        (2, "u@1.2.3.4 x"),
        (3, "clean"),
        (None, None),
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = {
        (1, "😀 [email], [phone]!"): 2,
        (2, "[email][ip] x"): 1,
        (3, "clean"): 1,
        (None, None): 1,
    }
    assert collect_row_counts(redacted_df, "doc_id", "text") == expected


def test_redaction_handles_many_spans_and_nested_spans(spark):
    rows = [
        (1, "é words ann@example.org " * 50_000),
        (2, "\ufeffu@1.2.3.4-a-5.6.7.8-b\ufeff😀"),
    ]
    expected = {
        (1, "é words [email] " * 50_000): 1,
        (2, "\ufeff[email][ip][ip]\ufeff😀"): 1,
    }
    assert (
        collect_row_counts(redact_pii(make_documents_df(spark, rows)), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_documents_df(spark, [])).collect() == []
