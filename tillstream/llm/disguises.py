"""Normalization of obfuscated identifiers, with offset mapping back to the source text."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

# Maps Cyrillic letters, Greek letters and other symbols to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(
        zip("аеіјкорсѕухԁһАВЕІЈКМНОРСЅТХ", "aeijkopcsyxdhABEIJKMHOPCSTX", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("ıɡ。−", "ig.-", strict=True)),
}
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_REPEATS = {"double": 2, "triple": 3}

_DIGIT_NAME_PATTERN = "|".join(_DIGIT_NAMES)
_BRACKETED = r" {{0,2}}[\[({{<] ?(?:{}) ?[\])}}>] {{0,2}}"
_AT = _BRACKETED.format("at|@")
_DOT = _BRACKETED.format(r"dot|\.") + "| dot "
_REGEX_FLAGS = re.ASCII | re.IGNORECASE


class Edit(NamedTuple):
    """A length-changing replacement: a span in a transducer's output and the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites every match of ``pattern``. ``cue`` is a cheap prefilter that skips text that cannot match."""

    cue: Callable[[str], object]
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted offsets."""
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text) if self.cue(text) else text, edits


class NormalizedText:
    """Holds the ``text`` produced by applying all transducers to a source string in order."""

    def __init__(self, source: str) -> None:
        self.text, self._layers = source, []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalized text back to its span in the source."""
        for edits in reversed(self._layers):
            if n_preceding := bisect_right(edits, start, key=lambda edit: edit.start):
                edit = edits[n_preceding - 1]
                start = (
                    edit.source_start
                    if start < edit.end
                    else edit.source_end + start - edit.end
                )
            if n_preceding := bisect_left(edits, end, key=lambda edit: edit.start):
                edit = edits[n_preceding - 1]
                end = edit.source_end + max(0, end - edit.end)
        return start, end


@lru_cache(maxsize=2**16)
def _normalize_character(character: str) -> str:
    """Convert a character to its ASCII equivalent if it has one. Invisible characters become empty strings."""
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    normalized = {"Cf": "", "Pd": "-"}.get(
        category, _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    )
    return normalized if normalized.isascii() else character


def _spelled_to_digits(match: re.Match) -> str:
    return str(_DIGIT_NAMES.index(match["name"].lower())) * _REPEATS.get(
        (match["repeat"] or "").lower(), 1
    )


def _make_substring_prefilter(*substrings: str) -> Callable[[str], bool]:
    encoded = [substring.encode() for substring in substrings]
    return lambda text: any(map(text.encode().lower().__contains__, encoded))


_NORMALIZABLE_CHARS = re.compile(r"[^\x00-\x7fÀ-ÿ]")
_TRANSDUCERS = (
    Transducer(
        lambda text: not text.isascii(),
        _NORMALIZABLE_CHARS,
        lambda match: _normalize_character(match[0]),
    ),
    Transducer(
        _make_substring_prefilter(*_DIGIT_NAMES),
        re.compile(
            rf"\b(?:(?P<repeat>double|triple) )?(?P<name>{_DIGIT_NAME_PATTERN})\b(?:,?[ -](?=(?:double |triple )?(?:{_DIGIT_NAME_PATTERN})\b))?",
            _REGEX_FLAGS,
        ),
        _spelled_to_digits,
    ),
    Transducer(
        _make_substring_prefilter("plus"),
        re.compile(r"(?<![0-9] )\bplus ?(?=[0-9])", _REGEX_FLAGS),
        lambda _: "+",
    ),
    # A bare "at" is a common word, so only replace it before a domain whose dot is also obfuscated.
    Transducer(
        _make_substring_prefilter("@", "dot", "[", "(", "{", "<"),
        re.compile(
            rf"{_AT}| @ (?=[a-z0-9-]+(?:\.[a-z]|{_DOT}))| at (?=[a-z][a-z0-9-]*(?:{_DOT})[a-z])",
            _REGEX_FLAGS,
        ),
        lambda _: "@",
    ),
    Transducer(
        _make_substring_prefilter("dot", "[", "(", "{", "<"),
        re.compile(rf"(?<=[a-z0-9])(?:{_DOT})(?=[a-z0-9])", _REGEX_FLAGS),
        lambda _: ".",
    ),
)
