"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.jobs import personal_data, read_table
from barcast.llm.pii import (
    PII_KINDS,
    BootstrapSettings,
    find_personal_data,
    redact,
    scrub,
    seed_spans,
    span_report,
)
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a@.+-( )0é\n",
    "@b.c",
    "1.2",
    "255",
    "256",
    ".007",
    CARD_NUMBER,
    "+1 555 010",
    "٣",
]


def reference_pii_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        values = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            12 <= len(values) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
        )

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, detectors)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def redact_texts(spark, texts, **options):
    docs = create_documents_df(spark, enumerate(texts))
    return [
        row.text
        for row in sorted(redact(docs, find_personal_data(docs, **options)).collect())
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_spans_match_reference_regexes(text):
    assert list(seed_spans(text)) == reference_pii_spans(text)


def test_report_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = set()
    for row in read_table(spark, data_dir, "documents").collect():
        spans = sorted(reference_pii_spans(row.text), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.add(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert set(map(tuple, personal_data(spark, data_dir).collect())) == expected


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seed_numbers = [f"+1 555 010 {n:04}" for n in range(40)]
    local_numbers = [f"(555) 019-{n:04}" for n in range(15)]
    lines = [f"ring me on {number}" for number in seed_numbers + local_numbers]
    lines += [f"desk line: {number}" for number in [*local_numbers, "555-0142"]]
    lines += [
        f"invoice {number}"
        for number in [seed_numbers[0], *(f"2024-{n:04}" for n in range(9))]
    ]
    texts = [
        f"{generate_text(n, 3)} {line} {generate_text(n + 500, 3)}"
        for n, line in enumerate(lines)
    ]

    def get_unredacted_lines(result):
        return [line for line, text in zip(lines, result) if "[PHONE]" not in text]

    assert get_unredacted_lines(redact_texts(spark, texts)) == lines[-9:]
    after_one_iteration = redact_texts(
        spark, texts, settings=BootstrapSettings(turns=1)
    )
    assert (
        get_unredacted_lines(after_one_iteration)
        == [line for line in lines if "desk" in line] + lines[-9:]
    )


@pytest.mark.parametrize("limit, joins", [(1000, False), (0, True)])
def test_scrub_shuffles_only_above_shared_pattern_limit(spark, limit, joins):
    cases = {f"écris à n{n}@mail.example": "écris à [EMAIL]" for n in range(12)}
    cases |= {f"ring +1 555 010 {n:04}": "ring [PHONE]" for n in range(12)}
    cases["ring 555-0142, 10.0.0.1, écris à root@intranet"] = (
        "ring [PHONE], [IP], écris à [EMAIL]"
    )
    cases["part 555-0199"] = "part 555-0199"
    result_df = scrub(
        create_documents_df(spark, enumerate(cases)), max_shared_patterns=limit
    )
    assert ("Exchange" in get_physical_plan(result_df)) == joins
    assert [row.text for row in sorted(result_df.collect())] == list(cases.values())


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    seed_rows = [("badge", f"zx-{n:05}") for n in range(12)] + [
        (None, "x"),
        ("badge", None),
    ]
    seeds_df = spark.createDataFrame(seed_rows, "kind string, value string")
    texts = [f"staff ZX-{n:05}" for n in range(13)] + ["lost ZX-00001", "part ZX-99999"]
    assert redact_texts(spark, texts, seeds=seeds_df)[12:] == [
        "staff [BADGE]",
        "lost [BADGE]",
        texts[-1],
    ]


def find_and_redact(docs, length_column):
    return redact(docs, find_personal_data(docs), length_column)


@pytest.mark.parametrize("redaction", [find_and_redact, scrub])
def test_redacts_edge_case_rows(spark, redaction):
    filler = "a" * 300_000 + " " + "1" * 300_000
    cases = [
        (1, None, None),
        (2, "", ""),
        *[(3, "😀 to a@b.example.", "😀 to [EMAIL].")] * 2,
        (3, "another text", "another text"),
        (None, f"{CARD_NUMBER}, 10.0.0.1", "[CARD], [IP]"),
        (4, "root@10.0.0.1 overlaps", "[EMAIL] overlaps"),
        (5, f"{filler} a@b.example", f"{filler} [EMAIL]"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    docs = docs.selectExpr("*", "-1 AS size")
    result = redaction(docs, length_column="size").collect()
    assert list(result[0].asDict()) == docs.columns
    assert Counter((row.doc_id, row.text, row.size) for row in result) == Counter(
        (doc_id, after, -1 if after == before else len(after))
        for doc_id, before, after in cases
    )


def test_empty_input_returns_empty_report(spark):
    docs = create_documents_df(spark, [])
    assert span_report(docs, find_personal_data(docs)).collect() == []
