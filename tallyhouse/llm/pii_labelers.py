"""Weak-supervision labeling functions for candidate spans. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.pii_candidates import KINDS

# Gazetteers: common given names, street types, words that start a sentence or name an institution,
# IBAN country codes, and well-known API key prefixes.
_GIVEN_NAMES = """ahmed alice ana anna bob carlos carmen david elizabeth emma fatima hans james jane
    javier jean jennifer john jorge juan julia karl laura linda lucas maria marie mary michael
    mohammed olivia patricia paul peter pierre priya robert sarah sophie susan thomas william"""
_STREET_TYPES = "avenue boulevard court drive lane place road square street terrace way"
_NON_NAME_WORDS = """an and at bank by city company das der die el for from in la las le les los new
    north of on south that the this to un une united university with"""
_IBAN_COUNTRY_CODES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_API_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb-"


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?iU)\b{_alternation_pattern(words)}\b"


def _preceding_keyword_pattern(keywords: str) -> str:
    return _whole_word_pattern(keywords) + r"(?:\W+\w+){0,2}\W*$"


@dataclass(frozen=True)
class PatternLabeler:
    """Votes when a candidate's ``field`` (``value`` or ``before``) matches the regex for its kind."""

    vote: int
    field: str
    patterns: Mapping[str, str]

    def __call__(self, candidate: Column) -> Column:
        is_match = F.lit(False)
        for kind, pattern in self.patterns.items():
            is_match |= (candidate["kind"] == KINDS.index(kind)) & candidate[
                self.field
            ].rlike(pattern)
        return F.when(is_match, self.vote).otherwise(0)


_NON_PII_NUMBER_CONTEXT = _preceding_keyword_pattern(
    "build invoice isbn order part serial sku tracking version"
)

LABELERS: dict[str, Callable[[Column], Column]] = {
    "strict_format": PatternLabeler(
        1,
        "value",
        {
            "email": r"\.[A-Za-z]{2,}$",
            "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
            "phone": r"^\+[1-9]",
            "iban": r"^[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]){8,}$",
            "secret": r"^(?:[A-Za-z_-]*+[0-9]++(?=[A-Za-z])){4}",
            "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
            "account": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
            "local_phone": r"^(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$",
            "name": r"^(?:Dr|Mr|Mrs|Ms|Frau|Herr|Madame|Monsieur|Señor|Señora)\.? ",
        },
    ),
    "implausible_format": PatternLabeler(
        -1,
        "value",
        {
            **dict.fromkeys(("card", "account", "local_phone"), r"([0-9])(?:\D?\1){6}"),
            "secret": r"[a-z]{3,}[_-][a-z]{3,}[_-]|^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-",
            "name": r"^(\S+) \1\b",
        },
    ),
    "gazetteer": PatternLabeler(
        1,
        "value",
        {
            "card": r"^(?:3[47]|4|5[1-5]|6011)",
            "iban": "^" + _alternation_pattern(_IBAN_COUNTRY_CODES),
            "secret": "^" + _alternation_pattern(_API_KEY_PREFIXES),
            "address": _whole_word_pattern(_STREET_TYPES),
            "name": _whole_word_pattern(_GIVEN_NAMES) + " ",
        },
    ),
    "ordinary_gazetteer": PatternLabeler(
        -1,
        "value",
        {
            "address": f"^(?!.*{_whole_word_pattern(_STREET_TYPES)})",
            "name": _whole_word_pattern(_NON_NAME_WORDS),
        },
    ),
    "personal_context": PatternLabeler(
        1,
        "before",
        {
            "email": _preceding_keyword_pattern("contact email mail write"),
            **dict.fromkeys(
                ("card", "iban", "account"),
                _preceding_keyword_pattern("account card iban visa"),
            ),
            **dict.fromkeys(
                ("phone", "local_phone"),
                _preceding_keyword_pattern("call fax mobile phone tel"),
            ),
            "secret": r"(?i)(?:bearer|key|password|secret|token)\W+$",
            "national_id": _preceding_keyword_pattern("security ssn taxpayer"),
            "date": _preceding_keyword_pattern("birth birthday born dob geboren"),
            "address": _preceding_keyword_pattern("address live lives living resides"),
            "name": _whole_word_pattern(
                "contact dear name named patient regards signed"
            )
            + r"(?: is)?\W+$",
        },
    ),
    "impersonal_context": PatternLabeler(
        -1,
        "before",
        {
            **dict.fromkeys(
                ("card", "account", "local_phone", "national_id"),
                _NON_PII_NUMBER_CONTEXT,
            ),
            "secret": _preceding_keyword_pattern(
                "checksum commit digest hash md5 revision sha1 sha256"
            ),
            "date": _preceding_keyword_pattern("dated published released updated"),
            "name": _whole_word_pattern("in near of the") + " $",
        },
    ),
}
