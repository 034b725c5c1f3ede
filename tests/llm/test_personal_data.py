"""PII detection and masking tests. All addresses and card, account and phone numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

from cabstand.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    personal_data_scan,
)
from tests.llm.corpora import (
    corpus,
    has_no_python_udfs,
    get_executed_plan,
    table,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_findings(spark, texts):
    rows = find_personal_data(corpus(spark, texts)).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_hardened_regexes_match_reference_patterns(spark):
    rng = Random(0)
    fragments = [
        *"ab_@..-+ (😀\n19",
        "a@b.c",
        "1.2.",
        "256",
        "0" * 12,
        "4111 1111 1111 1111",
        "+1 555",
        "-0100",
    ]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1"]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1_000)]

    for row in find_personal_data(corpus(spark, texts)).collect():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in REFERENCE_RULES
        ]
        assert sorted(actual) == sorted(reference_spans(row.text)), row.text


def test_validates_card_and_iban_checksums(spark):
    texts = [
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32 EUR",
        "GB83WEST12345698765432",
    ]
    assert collect_findings(spark, texts) == [
        [("card", texts[0], 0.8)],
        [],
        [("iban", texts[2][:-4], 0.8)],
        [],
    ]


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "10.0.0.1",
        "Server 10.0.0.1",
        "10.0.0.1 is the version",
        "server" + " " * 60 + "10.0.0.1",
    ]
    assert [spans[0][2] for spans in collect_findings(spark, texts)] == [
        0.7,
        1.0,
        0.5,
        0.7,
    ]


def test_low_confidence_patterns_require_context(spark):
    numbers = {
        "ssn": "123-45-6789",
        "local_phone": "(212) 555-0100",
        "short_card": "3782 822463 10005",
    }
    texts = [
        f"{word}: {number}"
        for word, number in zip(["SSN", "Téléphone", "Amex"], numbers.values())
    ]

    assert collect_findings(spark, texts) == [
        [(kind, number, 0.65)] for kind, number in numbers.items()
    ]
    assert (
        collect_findings(
            spark, [*numbers.values(), "SSN 666-45-6789", "sample SSN 123-45-6789"]
        )
        == [[]] * 5
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        "😀 a@b.example﻿ é 10.0.0.1": "😀 [EMAIL]﻿ é [IP]",
        "x10.0.0.1@b.example!": "[EMAIL]!",
        "a@b.example+1 212 555 0100": "[EMAIL][PHONE]",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    masked_df = mask_personal_data(corpus(spark, list(expected_by_text))).orderBy(
        "doc_id"
    )
    assert [row.text for row in masked_df.collect()] == list(expected_by_text.values())


def test_masking_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
        "é a@b.example " * 20_000,
    ]
    masked_df = mask_personal_data(corpus(spark, texts)).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_detection_preserves_rows_and_columns(spark):
    docs = with_conflicting_columns(corpus(spark, [(None, "a@b.example")] * 2))
    findings_df = find_personal_data(find_personal_data(docs))
    assert findings_df.columns == [*docs.columns, "spans"]
    assert [len(row.spans) for row in findings_df.collect()] == [1, 1]
    assert find_personal_data(corpus(spark, [])).collect() == []


def test_scan_matches_reference_on_test_corpus(spark, test_data):
    rows_by_id = {
        row.doc_id: row
        for row in personal_data_scan(spark, str(test_data / "sf0.01")).collect()
    }

    for doc_id, text in table(test_data, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_masking_uses_no_python_udfs_or_shuffle(spark, test_data):
    masked_df = mask_personal_data(
        spark.read.parquet(str(test_data / "sf0.01/documents.parquet"))
    )
    assert has_no_python_udfs(masked_df) and "Exchange" not in get_executed_plan(
        masked_df
    )
