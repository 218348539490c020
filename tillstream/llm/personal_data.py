"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers, even if obfuscated."""

import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tillstream.functions.columns import optimization_barrier
from tillstream.llm.disguises import NormalizedText
from tillstream.llm.tasks import apply_text_udf

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# The lookbehind avoids rescanning a long run of digits from every position.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column with the ``kind``, ``start``, ``end`` and ``disguised`` flag of each PII span.

    Spans are code point offsets into the original text, end exclusive, and are ordered by kind and start.
    Each row is scanned in full and independently, without a shuffle; a null or empty text has no spans.
    """
    spans = apply_text_udf(
        documents.sparkSession,
        lambda text: find_pii_spans(text.decode(errors="replace")),
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>",
    )
    return documents.withColumn("personal_data", optimization_barrier(spans))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, merging overlapping spans."""
    redacted = apply_text_udf(
        documents.sparkSession,
        lambda text: redact(text.decode(errors="replace")),
        "string",
    )
    return documents.withColumn("text", redacted)


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in the text, flagging those found only after normalisation as obfuscated."""
    spans = dict.fromkeys(_detect_spans(text), False)
    normalized = NormalizedText(text)
    if normalized.text != text:
        for kind, start, end in _detect_spans(normalized.text):
            spans.setdefault((kind, *normalized.source_span(start, end)), True)
    return [
        (*span, spans[span])
        for span in sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))
    ]


def redact(text: str) -> str:
    """Return the text with each PII span replaced by a placeholder."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        find_pii_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    yield from _find_emails(text)
    if not any(digit in text for digit in string.digits):
        return
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from the @, since matching the local part first is quadratic in word length."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if has_local_part := start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
