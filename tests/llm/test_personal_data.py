"""Formats against plain regular expressions, and discovery by context. All personal data here is made up."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs, personal_data
from tablewright.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import DOC_SCHEMA, collect_by_id, read_parquet_rows


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid_card_number(value: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return (
        16 <= len(_extract_digits(value)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def _reference_spans(text: str) -> list[tuple]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _collect_context_spans(docs_df, **kwargs) -> set[tuple]:
    rows = find_personal_data(docs_df.coalesce(2), **kwargs).collect()
    return {
        (row.doc_id, row.text[span.start : span.end], span.kind)
        for row in rows
        for span in row.spans
        if span.origin == "context"
    }


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-_+ (1é", "b.c", ".25", "256", "0.1.2", "4111", "1111 1111 1111"]
        ),
        max_size=25,
    )
)
def test_format_detection_matches_reference_regexes(parts):
    assert personal_data._find_format_matches("".join(parts)) == _reference_spans(
        "".join(parts)
    )


def test_scans_long_repetitive_text_in_linear_time():
    for text in (
        "a" * 300_000 + " @",
        "1" * 300_000 + "x",
        "1 " * 150_000,
        "1." * 50_000,
        "a@" * 50_000,
    ):
        assert all(
            origin != "format" or kind == "ip"
            for _, _, kind, origin, *_ in personal_data._iter_mentions(text)
        )


def test_report_matches_reference_regexes(spark, rough_dir):
    report = collect_by_id(jobs.personal_data_report(spark, rough_dir))
    documents = read_parquet_rows(rough_dir, "documents")
    assert len(report) == len(documents) and any(row.spans for row in report.values())
    for document in documents:
        row, spans = report[document["doc_id"]], _reference_spans(
            document["text"] or ""
        )
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in REFERENCE_FORMATS
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_bootstraps_new_patterns_from_discovered_values(table, either_join):
    local_numbers = [f"0171 555 01{i:02}" for i in range(12)]
    texts = [f"ring me on +44 20 7946 00{i:02}" for i in range(40)]
    texts += [f"ring me on {number}" for number in local_numbers] + [
        f"Durchwahl {number}" for number in local_numbers
    ]
    texts += [
        "Durchwahl 030 5550199",
        "it says 030 5550199 here",
        "we sold 12345678 units",
    ]
    docs_df = table(DOC_SCHEMA, *enumerate(texts))
    first_round_spans = {
        (40 + i, number, "phone") for i, number in enumerate(local_numbers * 2)
    }
    assert _collect_context_spans(docs_df, rounds=1) == first_round_spans
    assert _collect_context_spans(docs_df) == first_round_spans | {
        (64, "030 5550199", "phone"),
        (65, "030 5550199", "phone"),
    }


def test_patterns_require_enough_distinct_values_and_respect_validation(table):
    cards = [
        number
        for number in map(str, range(4111111111111100, 4111111111111300))
        if _is_valid_card_number(number)
    ]
    texts = ["fax +1 202 555 0100"] * 50 + ["fax 5550123"]
    texts += [f"paid by {number}" for number in (*cards, "4111111111111112")]
    texts += [f"write to user{i}@example.com" for i in range(9)] + [
        "write to kim [at] example [dot] org"
    ]
    texts += [f"badge QX{i}77Z" for i in range(10)]
    seeds_df = table(
        "kind string, value string",
        *[("badge", f"qx{i}77z") for i in range(9)],
        (None, "QX977Z"),
    )
    detected = {
        (value, kind)
        for _, value, kind in _collect_context_spans(
            table(DOC_SCHEMA, *enumerate(texts)), seeds=seeds_df
        )
    }
    assert detected == {
        ("kim [at] example [dot] org", "email"),
        *((f"QX{i}77Z", "badge") for i in range(10)),
    }


def test_redaction_masks_overlapping_and_adjacent_values(table):
    cases = {
        "\U0001f600 a@example.com, +1 (202) 555-0100.": "\U0001f600 [EMAIL], [PHONE].",
        "root@192.0.2.1": "[EMAIL]",
        "192.0.2.17 4111 1111 1111 1111": "[IP] [CARD]",
        "version 1.2.3.999 of 2024": "version 1.2.3.999 of 2024",
        "": "",
        None: None,
    }
    docs_df = table(
        f"{DOC_SCHEMA}, _spans int",
        *[(doc_id, text, 7) for doc_id, text in enumerate(cases)],
    )
    expected = [(doc_id, text, 7) for doc_id, text in enumerate(cases.values())]
    assert sorted(map(tuple, redact_personal_data(docs_df).collect())) == expected
