"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan, rows
from tests.llm.helpers import (
    TEXT_SCHEMA,
    create_df,
    create_text_df,
    generate_text,
    read_rows,
)
from threatlens.llm import queries
from threatlens.llm.label_model import LabelModel
from threatlens.llm.pii import PiiModel


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "😀 Write to a.b@mail.example.com, é 10.0.0.255!": "😀 Write to [EMAIL], é [IP]!",
    "Pay 4111 1111 1111 1111 or dial +1 (202) 555-0143.": "Pay [CARD] or dial [PHONE].",
    "+3056 9309 0259 04 overlaps": "[PHONE] overlaps",
    # The model learns that titles agree with the gazetteers, so a title can identify a name missing from both.
    "Ask Dr. John Smith or Ms Emma Jones.": "Ask Dr. [NAME] or Ms [NAME].",
    "Dear Zorba Quill, thanks.": "Dear [NAME], thanks.",
    "It was sent to Maria Schmidt today.": "It was sent to [NAME] today.",
    "They live at 12 Maple Street now.": "They live at [ADDRESS] now.",
    "Call (202) 555-0143 today.": "Call [PHONE] today.",
    "My SSN is 123-45-6789.": "My SSN is [SSN].",
    "IBAN: DE89 3704 0044 0532 0130 00": "IBAN: [IBAN]",
    "Ask jo [at] example [dot] org first.": "Ask [EMAIL] first.",
}
PII_FREE_TEXTS = [
    "The General Public License is long.",
    "Order 4111 1111 1111 1112 has shipped.",
    "Upgrade to version 300.1.2.3 now.",
    "Serial 000-12-3456 and 100 200 3000 units.",
    "See 3 Little Pigs on 2024-01-02.",
]


def base_spans(text):
    matches = (
        (kind, match, check)
        for kind, (regex, check) in BASE_RULES.items()
        for match in re.finditer(regex, text)
    )
    spans = ((kind, *match.span()) for kind, match, check in matches if check(match[0]))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(create_text_df(spark, [*REDACTIONS, *PII_FREE_TEXTS] * 50))


def test_redacts_pii_and_preserves_clean_text(spark, model):
    texts = [
        *REDACTIONS,
        *PII_FREE_TEXTS,
        generate_text(random.Random(1), 500),
        "",
        None,
    ]
    assert rows(model.redact(create_text_df(spark, texts))) == list(
        enumerate(map(REDACTIONS.get, texts, texts))
    )


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    rng = random.Random(2)
    fragments = [*"@.-+_ (é😀", "a", "b.c", "1", "0255", "256", "1.2"]
    fragments += ["+1 202", "555-0143", "4111111111111111", "x@y.z", "0" * 14]
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    detected = (
        model.find(create_text_df(spark, texts))
        .toArrow()
        .sort_by("doc_id")["spans"]
        .to_pylist()
    )
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"]
        ]
        for spans in detected
    ]
    assert actual == list(map(base_spans, texts))


def test_edge_case_rows(spark, model):
    adversarial = " ".join(
        [
            "1" * 200_000,
            "a" * 200_000,
            "1-" * 100_000,
            "@",
            "Ab " * 20_000,
            "x@" + "y." * 100_000 + "z",
        ]
    )
    records = [
        (None, "a@b.co"),
        (None, "a@b.co"),
        (1, None),
        (2, "é a@b.co " * 20_000),
        (3, adversarial),
    ]
    docs = create_df(spark, records, TEXT_SCHEMA).withColumns(
        dict.fromkeys(["spans", "finder"], F.lit("clash"))
    )
    span_stats_df = model.find(docs).select(
        "doc_id", F.size("spans"), F.array_max("spans.end"), "finder"
    )
    expected = [
        (1, 0, None),
        (2, 20_000, 179_999),
        (3, 1, len(adversarial)),
        (None, 1, 6),
        (None, 1, 6),
    ]
    assert rows(span_stats_df) == [(*row, "clash") for row in expected]
    assert rows(model.redact(docs.filter("doc_id = 2")), "text") == [
        ("é [EMAIL] " * 20_000,)
    ]


def test_empty_input_keeps_prior_rates(spark):
    model = PiiModel.fit(create_text_df(spark, []))
    assert model.reliabilities()["card", "form"] == pytest.approx((0.98, 0.05))
    assert rows(model.find(create_text_df(spark, []))) == []


def test_label_model_learns_rates_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(3)
    rates = np.array([[0.95, 0.9, 0.85, 0.55, 0.5], [0.05, 0.1, 0.1, 0.45, 0.5]])
    y_true = rng.random(20_000) < 0.35
    votes = (rng.random((20_000, 5)) < np.where(y_true[:, None], *rates)).astype(float)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    is_certain = np.zeros(len(counts), bool)

    label_model = LabelModel.fit(
        patterns, counts, is_certain, np.array([[0.7] * 5, [0.3] * 5])
    )
    assert label_model.rates == pytest.approx(rates, abs=0.06)
    weights = label_model.train_classifier(patterns, counts, is_certain)
    assert (
        np.mean((weights[0] + votes @ weights[1:] > 0) == y_true)
        > np.mean((votes.sum(axis=1) > 2) == y_true) + 0.03
    )


def test_query_reports_pii_for_every_document(spark, data_dir):
    def build_expected_row(doc_id, text):
        spans = base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = queries.personal_data(spark, data_dir)
    assert rows(result) == sorted(
        build_expected_row(*doc)
        for doc in read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert not any(
        operator in get_query_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )
