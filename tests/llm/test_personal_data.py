"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest

from kickcast.llm.anchor_parsers import PII_KINDS
from kickcast.llm.personal_data import (
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from kickcast.llm.queries import BASE_PII_KINDS, personal_data_spans
from kickcast.llm.tables import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_documents, results

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m) for kind in PATTERNS for m in re.finditer(PATTERNS[kind], text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scanner_matches_regex_reference_on_random_texts():
    rng = random.Random(1)
    parts = [
        *"@@..--  ++()_%aZé😀\n",
        *"0123456789",
        "255",
        "256",
        "0000",
        "1.2",
        "x.y",
        "٣",
        "²",
    ]
    parts += [
        "4111 1111",
        "1111-1111",
        "+1 (555)",
        ".10.",
        "token=",
        "tel",
        "://",
        "iban",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(40_000)]
    detected_spans = PiiScanner(PII_KINDS).scan(pa.array(texts))
    base_spans = [
        [span for span in spans if span[0] in BASE_PII_KINDS]
        for spans in detected_spans
    ]
    assert base_spans == list(map(by_patterns, texts))
    assert {span[0] for spans in base_spans for span in spans} == set(BASE_PII_KINDS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Write İ to ann.lee@mail.example.org.", "Write İ to <email>."),
        ("a@b@c.org or a@b.c_x@d.e", "a@<email> or <email><email>"),
        ("1.2.3.4.5.6.7.8 but not 1.2.3.256.4", "<ip>.<ip> but not 1.2.3.256.4"),
        (
            "4111-1111-1111-1111, not 4111 1111 1111 1112",
            "<card>, not 4111 1111 1111 1112",
        ),
        (
            "Call +1 (555) 010-9999. Tel.: (030) 555 0199.",
            "Call <phone>. Tel.: <local_phone>.",
        ),
        ("From 2001:db8::8a2e:7334. Or ip:fe80::1", "From <ipv6>. Or ip:<ipv6>"),
        ("Thanks, @ann_lee!", "Thanks, <handle>!"),
        ("Use (postgres://ann:pw@db.example/x).", "Use (<link>)."),
        ("https://x.example/users/ann, http://x.example/?a=1&UID=7", "<link>, <link>"),
        ("IBAN: DE89 3704 0044 0532 0130 00 and more", "IBAN: <iban> and more"),
        (
            "Account no. 12-3456/7; SSN 000-12-3456",
            "Account no. <account>; SSN <account>",
        ),
        (
            'token = "abcdefgh" API_KEY: k3y-v4lue.',
            'token = "<secret>" API_KEY: <secret>.',
        ),
        (
            "She lives at 221b Old Mill Road, upstairs",
            "She lives at <street>, upstairs",
        ),
    ],
)
def test_redaction_span_boundaries(spark, text, expected):
    docs_df = spark.createDataFrame(pa.table({"text": [text]}))
    assert redact_personal_data(docs_df).first()["clean_text"] == expected


def test_no_false_positives_on_text_resembling_pii():
    texts = [
        "Meet @ 12:30:45 in the hotel 1234567, 3 apples @2 each, version 1.2.3",
        "std::vector<int> and x[1::2], https://example.org/about?lang=en",
        "The token: something else. My secret is nothing. An account of 1984",
        "IBAN DE89 3704 0044 0532 0130 01, accountant 123456, 3 on the Road, 12 Abroad",
    ]
    assert PiiScanner(PII_KINDS).scan(pa.array(texts)) == [[]] * len(texts)


@pytest.mark.parametrize("unit", "1|1.|a@|a|+1|a:|://|tel |token=|iban ".split("|"))
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    PiiScanner(PII_KINDS).scan(pa.array([unit * 50_000 + "@"]))
    assert time.process_time() - start_time < 5


def test_handles_edge_cases_and_filters_by_pii_kind(spark):
    text = "😀 ann@example.org 10.0.0.1"
    documents = [
        *make_edge_case_documents(),
        (1, text),
        (1, text),
        (2, "x " * 600_000 + text),
    ]
    docs_df = make_documents_df(spark, documents, "spans", "clean_text")
    redacted = results(redact_personal_data(docs_df, ["email"]), documents)
    for document, row in results(find_personal_data(docs_df), documents).items():
        assert [tuple(span.values()) for span in row["spans"]] == by_patterns(
            document[1]
        )
        expected_text = document[1] and document[1].replace(
            "ann@example.org", "<email>"
        )
        assert redacted[document]["clean_text"] == expected_text
    assert redact_personal_data(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_personal_data(docs_df, ["shoe size"])


def test_personal_data_spans_query_matches_reference(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = by_patterns(texts[row["doc_id"]])
        serialized = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row["base_sha256"] == sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span for span in row["spans"].split(",") if span in serialized
        ] == serialized
        assert ("secret:" in row["spans"]) == ('token = "' in texts[row["doc_id"]])
