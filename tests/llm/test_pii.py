"""All addresses, numbers and credentials in this file are made up for the tests."""

import hashlib
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.pii import PiiDetector, fit_detector
from slotcast.llm.pii_candidates import (
    PREFILTER_PATTERN,
    BASE_KINDS,
    KINDS,
    find_base_spans,
    features,
    generate_candidates,
)
from slotcast.llm.pii_examples import EXAMPLES_SCHEMA, generate_synthetic_examples
from slotcast.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, read_pandas

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Handwritten cases, phrased differently from the detector's training examples.
REDACTIONS = {
    "Schreiben Sie an jürgen.müller@beispiel.de, danke.": "Schreiben Sie an [EMAIL], danke.",
    "I am jo.bloggs [at] example [dot] org these days": "I am [EMAIL] these days",
    "Ring the desk on (415) 555-0132 before noon.": "Ring the desk on [PHONE] before noon.",
    "Either 212-555-0147 or +44 20 7946 0958 will do": "Either [PHONE] or [PHONE] will do",
    "My phone is 4155550132.": "My phone is [PHONE].",
    "Paid by 4111 1111 1111 1111 12 days ago": "Paid by [CARD] 12 days ago",
    "It came from 2001:db8:85a3::8a2e:370:7334 and 192.0.2.1.": "It came from [IP] and [IP].",
    "Bitte auf DE89 3704 0044 0532 0130 00 überweisen": "Bitte auf [IBAN] überweisen",
    "Their SSN is 219-09-9999, they said": "Their SSN is [SSN], they said",
    'API_KEY = "9f86d081884c7d659a2feaa0c55ad015"': 'API_KEY = "[SECRET]"',
}
PII_FREE_TEXTS = [
    "On 2024-03-15 at 10:45:30 about 1 250 000 people had read chapters 12 13 14 15.",
    "See ISBN 978-3-16-148410-0, or pi as 3.14159265, or the years 1914-1918.",
    "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b last week.",
    "Your order 415-555-0132 has shipped, and we meet at noon.",
]


def reference_pii_spans(text):
    spans = []
    for priority, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(digits)
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(match.start(), priority, kind, match.end())] * is_valid[kind]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def corpus(spark, start_id):
    return documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 80))
            for doc_id in range(start_id, start_id + 200)
        ]
        + EDGE_CASE_ROWS,
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_examples(with_clashing_columns(corpus(spark, 0)))
    )


@pytest.fixture(scope="module")
def held_out(spark):
    return (
        generate_synthetic_examples(corpus(spark, 1000), n_examples=3000, seed=1)
        .withColumnRenamed("spans", "truth")
        .collect()
    )


FRAGMENTS = [
    *'@@..-+ ()_%aé٣:="',
    "0",
    "1.",
    "255",
    "256",
    "007",
    "4111",
    "1111 ",
    "18",
    "+1",
    "b.c",
    " at ",
    " DOT ",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    assert sorted(find_base_spans(text)) == sorted(reference_pii_spans(text))
    masked_text = re.sub("[0-9@]", "a", text)
    assert re.search(PREFILTER_PATTERN, masked_text) or not list(
        generate_candidates(masked_text)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "7",
        "0.",
        "1 ",
        "a@",
        "a.",
        "a:",
        "+1",
        "A1",
        '="',
        "a at ",
        "a dot ",
        "+1 (",
    ],
)
def test_adversarial_inputs_run_in_linear_time(unit):
    text = unit * 200_000
    assert all(
        features(text, span) for span in list(generate_candidates(text))[:100]
    ) and len(find_base_spans(text)) <= len(text)


def test_adjacent_numbers_generate_overlapping_candidates():
    text = "4111 1111 1111 1111 12"
    candidates = {
        (kind, text[start:end]) for kind, start, end in generate_candidates(text)
    }
    assert {
        ("card", text),
        ("card", text[:-3]),
        ("card", text[5:]),
        ("phone", text[:14]),
    } <= candidates


def test_detects_held_out_spans_with_high_precision_and_recall(
    spark, detector, held_out
):
    detections = detector.detect(
        documents(spark, enumerate(example.text for example in held_out))
    ).collect()
    ground_truth = {
        (doc_id, *span)
        for doc_id, example in enumerate(held_out)
        for span in example.truth
    }
    spans = {
        (row.doc_id, *span[:3]): span.base for row in detections for span in row.spans
    }
    model_spans = {span for span, is_base in spans.items() if not is_base}
    assert (
        len(model_spans & ground_truth)
        > 0.95 * len(model_spans)
        > len(ground_truth) / 2
    )
    for kind in KINDS:
        expected = {span for span in ground_truth if span[1] == kind}
        assert len(expected & spans.keys()) > 0.9 * len(expected), kind


def test_probabilities_are_calibrated_on_held_out_candidates(detector, held_out):
    candidates = [
        (example, span)
        for example in held_out
        for span in generate_candidates(example.text)
    ]
    probabilities = detector.probability(
        np.array([features(example.text, span) for example, span in candidates], float)
    )
    labels = np.array([span in example.truth for example, span in candidates])
    for low, high in [(0, 0.1), (0.1, 0.9), (0.9, 1.1)]:
        in_bin = (probabilities >= low) & (probabilities < high)
        assert labels[in_bin].mean() == pytest.approx(
            probabilities[in_bin].mean(), abs=1.5 / in_bin.sum() ** 0.5
        )


def test_redacts_pii_and_preserves_hard_negatives(spark, detector):
    redacted = dict(
        detector.redact(
            documents(spark, enumerate([*REDACTIONS, *PII_FREE_TEXTS]))
        ).collect()
    )
    assert [redacted[doc_id] for doc_id in sorted(redacted)] == [
        *REDACTIONS.values(),
        *PII_FREE_TEXTS,
    ]


def test_threshold_applies_per_kind_and_not_to_base_spans(spark, detector):
    docs = documents(
        spark, [(1, "Either 212-555-0147 or +44 20 7946 0958, SSN 219-09-9999")]
    )
    strict_detector = replace(detector, thresholds={"phone": 1.1})
    assert (
        strict_detector.redact(docs).first().text
        == "Either 212-555-0147 or [PHONE], SSN [SSN]"
    )


def test_candidate_ties_are_broken_by_longest_then_earliest_span(spark):
    constant_detector = PiiDetector((), (), (0.0,), (0.5,))
    [row] = constant_detector.detect(
        documents(spark, [(1, "1111 2222 3333 4445 5555 6666")])
    ).collect()
    assert [tuple(span) for span in row.spans] == [
        ("card", 0, 19, 0.5, False),
        ("phone", 20, 29, 0.5, False),
    ]


def test_preserves_edge_case_rows_and_detects_span_at_end_of_long_text(spark, detector):
    long_text = "😀 " * 700_000
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[(1, f"{long_text}a@b.org")] * 2])
    )
    detections = detector.detect(docs).selectExpr(
        "doc_id", "label", "size(spans)", "get(spans.start, 0)"
    )
    expected = [(doc_id, "mine", 0, None) for doc_id, _ in EDGE_CASE_ROWS] + [
        (1, "mine", 1, len(long_text))
    ] * 2
    assert Counter(map(tuple, detections.collect())) == Counter(expected)
    redacted = detector.redact(docs)
    assert redacted.dtypes == docs.dtypes
    assert count_rows(redacted, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, *[(1, f"{long_text}[EMAIL]")] * 2]
    )
    assert detector.detect(documents(spark, [])).collect() == []


def test_detects_only_base_spans_without_usable_training_data(spark):
    untrained_detector = fit_detector(
        documents(spark, [(None, None), ("call 555-0132", [None])], EXAMPLES_SCHEMA)
    )
    assert (
        untrained_detector.redact(documents(spark, [(1, "a@b.org 212-555-0147")]))
        .first()
        .text
        == "[EMAIL] 212-555-0147"
    )
    assert (
        generate_synthetic_examples(documents(spark, []), n_examples=50).count() == 50
    )


def test_sample_corpus_base_spans_match_reference_and_clean_documents_have_no_spans(
    spark, data_dir
):
    texts = read_pandas(data_dir, "documents").set_index("doc_id").text
    result = personal_data(spark, data_dir)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        texts.index
    ) and "Exchange" not in physical_plan(result)
    for doc_id, *counts, digest, spans in rows:
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_pii_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        assert re.search("[0-9]", texts[doc_id]) or not spans
    assert any("secret" in row.spans for row in rows)
