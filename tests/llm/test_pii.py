"""All names, addresses, numbers and keys in this module are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.pii import estimate_reliabilities, fit_span_classifier, redact
from tallyhouse.llm.pii_candidates import BASE_KINDS, find_candidates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    read_sample_rows,
    sha256,
)
from tests.support import SAMPLE_DIR

REDACTION_CASES = {
    "😀 Write to jo.x@mail.example.org, or b@c.": "😀 Write to [EMAIL], or b@c.",
    "Host 10.0.0.255, not 10.0.0.256": "Host [IP], not 10.0.0.256",
    "Pay with 4111 1111 1111 1111 today": "Pay with [CARD] today",
    "Call +1 (555) 010-7788 or (555) 010-9911.": "Call [PHONE] or [LOCAL_PHONE].",
    "+192.168.100.200@example.org": "[EMAIL]",
    "\ufeffa@b.c\ufeff1.1.1.1+1234567890": "\ufeff[EMAIL]\ufeff[IP][PHONE]",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
    "Her SSN is 123-45-6789.": "Her SSN is [NATIONAL_ID].",
    "Send it to DE00 1234 5678 9012 3456 78 soon": "Send it to [IBAN] soon",
    "We met Dr. Quill and Maria Example.": "We met [NAME] and [NAME].",
    "He was born on 1980-02-29 and lives at 12 Sample Street.": (
        "He was born on [DATE] and lives at [ADDRESS]."
    ),
}
CLEAN_TEXTS = [
    "The report was published on 2020-01-15 in New York.",
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 for order 123456789012.",
    "Ha Ha Ha, said the Grand Duke about 3 Blind Mice.",
]


def find_base_spans(text: str) -> list[tuple[int, int, int]]:
    """Return (start, kind, end) spans of the base PII kinds using reference regex rules."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(term - 9 * (term > 9) for term in weighted) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def test_base_spans_match_reference_implementation():
    rng = random.Random(8)
    parts = [
        *"@@...+- (a_é",
        "b.c",
        "0",
        "7",
        "25",
        "0255",
        "1.2",
        "4111",
        "+49",
        "0000000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(20_000)]
    actual = [
        [(c["start"], c["kind"], c["end"]) for c in row if c["kind"] < len(BASE_KINDS)]
        for row in find_candidates(pa.array(texts)).to_pylist()
    ]
    assert actual == [find_base_spans(text) for text in texts]
    assert {kind for row in actual for _, kind, _ in row} == {0, 1, 2, 3}


def test_long_repetitive_texts_yield_no_candidates():
    texts = [unit * 200_000 for unit in ("a", "1", "1 ", "a@", "a1", "+1(", "A")]
    texts.append("9" * 9000 + ".1.1.1")
    assert find_candidates(pa.array(texts)).to_pylist() == [[]] * len(texts)


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.2, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < reliabilities, true_labels, -true_labels)
    observed_votes = votes * (rng.random(votes.shape) < 0.7)
    patterns, counts = np.unique(observed_votes, axis=0, return_counts=True)
    priors, estimates = estimate_reliabilities(
        np.zeros(len(counts), int), patterns, counts
    )
    assert [priors[0], *estimates] == pytest.approx([0.2, *reliabilities], abs=0.02)


def test_redaction_replaces_only_pii(spark):
    docs = documents(spark, [*REDACTION_CASES, *CLEAN_TEXTS, *EDGE_CASE_TEXTS])
    redacted_df = redact(docs, fit_span_classifier(docs))
    assert redacted_df.columns == docs.columns
    assert collect_ordered_by_id(redacted_df, "text") == [
        *REDACTION_CASES.values(),
        *CLEAN_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_classifier_generalizes_to_spans_where_all_labelers_abstain(spark):
    unlabeled_df = documents(
        spark, ["ask nurse Zorvik Plume", "visit sunny Green Valleys"]
    )
    weakly_labeled_df = documents(
        spark, ["Dear Zorvik Tharn,", "ask nurse Sophie Brann"] * 60
    )
    before, after = (
        collect_ordered_by_id(redact(unlabeled_df, fit_span_classifier(corpus)), "text")
        for corpus in (unlabeled_df, weakly_labeled_df)
    )
    assert before == ["ask nurse Zorvik Plume", "visit sunny Green Valleys"]
    assert after == ["ask nurse [NAME]", "visit sunny Green Valleys"]


def test_job_matches_reference_on_sample_documents(spark):
    actual = (
        jobs.personal_data_spans(spark, SAMPLE_DIR)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for row, doc in zip(actual, read_sample_rows("documents"), strict=True):
        spans = find_base_spans(doc["text"] or "")
        expected = [f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row["base_sha256"] == sha256(",".join(expected))
        assert [
            s for s in row["spans"].split(",") if s.partition(":")[0] in BASE_KINDS
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in expected)
            for kind in BASE_KINDS
        )
        assert not row["spans"] or re.search("[0-9]", doc["text"])
