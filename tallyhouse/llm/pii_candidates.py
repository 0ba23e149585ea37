"""Extraction of candidate PII spans, in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Base kinds are always treated as PII. The other kinds are voted on by the labelers.
BASE_KINDS = ("email", "ip", "card", "phone")
VOTED_KINDS = (
    "iban",
    "secret",
    "national_id",
    "account",
    "local_phone",
    "date",
    "address",
    "name",
)
KINDS = BASE_KINDS + VOTED_KINDS

CANDIDATES_SCHEMA = (
    "array<struct<start: long, kind: int, end: long, value: string, before: string>>"
)

_CONTEXT_CHARS = 40
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITALIZED = r"[A-ZÀ-ÖØ-Þ](?<!\w\w)[a-zß-öø-ÿ]{1,20}\b"
_TITLE_DOT = r"(?:(?<=\b[MD]r)|(?<=\bMs)|(?<=\bMrs))\."
_NAME = re.compile(rf"{_CAPITALIZED}(?:{_TITLE_DOT})?(?: {_CAPITALIZED}){{1,2}}")
_DIGIT_AND_LETTER_AHEAD = r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])"

# Permissive patterns for the voted kinds that contain a digit. On overlap, the pattern listed first
# takes precedence.
_CANDIDATE_PATTERNS = {
    "iban": r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    "secret": rf"(?<![\w-])(?=[\w-]{{20}}){_DIGIT_AND_LETTER_AHEAD}[\w-]{{20,200}}(?![\w-])",
    "national_id": r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "account": r"[0-9](?<!\w\w)(?:[0-9]{11,18}|[0-9]{3}(?:[ -][0-9]{4}){3})\b",
    "local_phone": r"[(0-9](?<![\w-].)[0-9]{2,4}\)?[ ./-][0-9]{3}[ .-]?[0-9]{4}(?![\w-])",
    "date": r"[0-9](?<![\w.-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_CAPITALIZED}){{2,4}}",
}
_CANDIDATE_REGEXES = {
    kind: re.compile(pattern) for kind, pattern in _CANDIDATE_PATTERNS.items()
}


class Candidate(NamedTuple):
    """A span of code points ``start`` to ``end`` (exclusive). ``kind`` indexes into ``KINDS``."""

    start: int
    kind: int
    end: int
    value: str
    before: str


def find_candidates(texts: pa.Array) -> pa.Array:
    """Return each text's candidates, sorted by start, then kind. Only base kinds may overlap."""
    has_digit = pc.match_substring_regex(texts, "[0-9]").to_pylist()
    fields = zip(
        Candidate._fields,
        [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string()],
    )
    return pa.array(
        map(_find_text_candidates, texts.to_pylist(), has_digit),
        pa.list_(pa.struct(fields)),
    )


def _find_text_candidates(text: str, has_digit: bool) -> list[Candidate]:
    spans = [*_find_emails(text), *(_find_valid_numbers(text) if has_digit else ())]
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, pattern in {
        **(_CANDIDATE_REGEXES if has_digit else {}),
        "name": _NAME,
    }.items():
        for start, end in map(re.Match.span, pattern.finditer(text)):
            if 1 not in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end))
    return sorted(
        Candidate(
            start,
            KINDS.index(kind),
            end,
            text[start:end],
            text[max(start - _CONTEXT_CHARS, 0) : start],
        )
        for kind, start, end in spans
    )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost email matches, scanning back from ``@`` so long words add no overhead."""
    min_start = 0
    for at_pos, end in map(re.Match.span, _DOMAIN.finditer(text)):
        start = min_start + len(text[min_start:at_pos].rstrip(_EMAIL_LOCAL_PART_CHARS))
        if start < at_pos:
            yield "email", start, end
        min_start = end if start < at_pos else at_pos


def _find_valid_numbers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost IP, card and phone matches that pass validation.

    Invalid matches are not searched again for valid substrings.
    """
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0
