"""All addresses and numbers in this module are synthetic or well-known test values."""

from __future__ import annotations

import hashlib
import random
import re

from docferry.llm import queries
from docferry.llm.personal_data import find_personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    read_table_records,
)


def digits(match):
    return [int(character) for character in match if character in "0123456789"]


def is_luhn_valid(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(card_digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    rows = records(
        find_personal_data(with_clashing_columns(documents(spark, texts))).select(
            "doc_id", "spans"
        )
    )
    return [row["spans"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_sample_corpus_spans_match_reference(spark, sample_dir):
    expected = []
    for row in read_table_records(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_DETECTORS
                ),
                digest,
            )
        )
    assert_same_rows(
        queries.personal_data_spans(spark, sample_dir).drop("spans"), expected
    )


def test_random_and_edge_case_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"..--  @@+()_a🙂é\n",
        "1",
        "25",
        "256",
        "0007",
        "b.c",
        "4111111111111111",
        "+1 555 010 0199",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "99999999999999999999.1.1.1",
        "🙂 a@b.c " * 3_000,
    ]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ] == reference_spans(text)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + " @",
        "+1" + " " * 500_000,
        "a@" + "b." * 200_000 + "c",
    ]
    texts += ["AB12 " * 20_000, "4111 1111 1111 1111 " * 10_000]
    assert [len(spans) for spans in collect_spans(spark, texts)] == [
        0,
        0,
        0,
        0,
        1,
        0,
        10_000,
    ]


def test_additional_detectors_require_valid_checksum_or_context_word(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay to DE89370400440532013000.": [("iban", "DE89370400440532013000")],
        "pay to DE89370400440532013001.": [],
        "4111111111111111 5500000000000004": [
            ("card", "4111111111111111"),
            ("card", "5500000000000004"),
        ],
        "4111111111111112": [],
        "BE68 5390 0754 7034 EUR 50": [("iban", "BE68 5390 0754 7034")],
        "ES91 2100 0418 4502 0005 1332 BIC ABCD": [
            ("iban", "ES91 2100 0418 4502 0005 1332")
        ],
        "🙂 AB13 BE68 5390 0754 7034 BE68 5390 0754 7034 PAID": [
            ("iban", "BE68 5390 0754 7034")
        ]
        * 2,
        "card 2024 4111 1111 1111 1111": [("card", "4111 1111 1111 1111")],
        "4111-1111-1111-1111 5500 0000 0000 0004": [
            ("card", "4111-1111-1111-1111"),
            ("card", "5500 0000 0000 0004"),
        ],
        " ".join(map(str, range(1990, 2030))): [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789")],
        "lot 123-45-6789": [],
        "call (555) 555-0123": [("phone", "(555) 555-0123")],
        "call +1 (555) 555-0123": [("phone", "+1 (555) 555-0123")],
        "sizes 555-555-0123": [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_spans(spark, list(cases)), strict=True
    ):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == expected


def test_context_word_applies_to_all_numbers_within_window(spark):
    phones = ["555-555-0121", "555-555-0122", "555-555-0123", "555-555-0124"]
    cases = {
        "Phone: " + ", ".join(phones): phones[:3],
        ", ".join(phones) + " (fax)": phones[2:],
        "SSN: 123-45-6789, 234-56-7890": ["123-45-6789", "234-56-7890"],
        f"tel {phones[0]}{'🙂' * 24}{phones[1]}": phones[:2],
        f"tel {phones[0]}{'🙂' * 25}{phones[1]}": phones[:1],
        ", ".join(phones): [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_spans(spark, list(cases)), strict=True
    ):
        assert [text[span["start"] : span["end"]] for span in spans] == expected


def test_context_adjusts_score_without_dropping_certain_spans(spark):
    scores = [
        spans[0]["score"]
        for spans in collect_spans(
            spark, ["version 1.2.3.4", "see 1.2.3.4", "server 1.2.3.4"]
        )
    ]
    assert scores == [0.3, 0.6, 0.95]


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        find_personal_data(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
