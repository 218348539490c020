"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.texts import assert_extra_columns_preserved, documents, read_texts
from tillstream.llm import queries
from tillstream.llm.personal_data import (
    KINDS,
    find_personal_data,
    find_pii_spans,
    redact,
    redact_personal_data,
)


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            map(
                int,
                "".join(
                    str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
                ),
            )
        )
        % 10
        == 0
    )


def reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


FRAGMENTS = [
    *"@@..+- (a_1é🚲",
    "a.b",
    "1.2",
    "255",
    "256",
    "4111 1111",
    "1111-1111",
    "​",
    " dot ",
    "[at]",
    "six",
    "ﬁ",
]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span[3]] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim(AT)example{.}org"),
        ("email", "kim dot lee at mail dot example dot org"),
        ("email", "kim @ example.org"),
        ("email", "kim＠ехаmple．org"),
        ("email", "ﬁona​@exam­ple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "Four triple one 1111–1111 11 double one"),
        ("phone", "plus one five five five zero one zero zero one two three"),
        ("phone", "+٤٤\xa020 7946 09 five eight"),
    ],
)
def test_obfuscated_pii_span_maps_to_original_offsets(kind, disguised):
    prefix = "🚲 ﬃ​ seven [dot] x, so ​"
    text = f"{prefix}{disguised}​, and nine more"
    assert [span for span in find_pii_spans(text) if span[3]] == [
        (kind, len(prefix), len(prefix) + len(disguised), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "See it at example.org",
        "one plus two is three",
        "meet at six on the dot tomorrow",
        "3 @ 4.50",
        "v1.2.3.400",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text) == [] and redact(text) == text


def test_partially_obfuscated_pii_is_fully_redacted():
    assert redact("to mаrk@example.org or 10.0.0.1.") == "to <EMAIL> or <IP>."


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@", "a@", "+1(", " ", " at a", "one ", "​", "[", "-@a.b "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    find_pii_spans(f"{unit * 200_000} dot @")
    assert time.process_time() - start < 10


def test_corpus_spans_match_reference_without_obfuscation_false_positives(
    spark, corpus
):
    expected = []
    for doc_id, text in read_texts(corpus):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(queries.personal_data_spans(spark, corpus), expected)


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    filler = "é " * 500_000
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "a@b.c"),
            (None, "a@b.c"),
            (3, f"{filler}a [at] b.c"),
        ],
    )
    result_df = find_personal_data(docs)
    expected_starts = [(1, []), (2, []), (None, [0]), (None, [0]), (3, [len(filler)])]
    assert_rows_equal(
        result_df.select("doc_id", "personal_data.start"), expected_starts
    )
    assert_extra_columns_preserved(result_df)
    expected_redacted = [
        ("",),
        ("",),
        ("<EMAIL>",),
        ("<EMAIL>",),
        (f"{filler}<EMAIL>",),
    ]
    assert_rows_equal(redact_personal_data(docs).select("text"), expected_redacted)
