"""Candidate span generation and labeling functions for PII detection.

A high-recall regex generates candidates for each entity type. Four labelers then vote on each: a strict regex,
a value validator, a gazetteer lookup, and a keyword match on the preceding words. Each may be noisy.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from loanloom.llm.personal_patterns import Span, extract_digits, has_digit, passes_luhn
from loanloom.llm.weak_supervision import ABSTAIN, AGAINST, FOR

Labeler = Callable[[str], int]

LABELERS = ("pattern", "check", "gazetteer", "context")
# Span features: length, digit ratio, word count, and the classes of the preceding and following characters.
NUM_FEATURES = 5
FEATURE_LEVELS = 4

# Gazetteers: common English, German, French and Spanish names, and typical tokens of the other entity types.
_GIVEN_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen claire daniel david elizabeth emily emma françois
    hans isabel jacques james jane javier jean jennifer john josé juan julia klaus laura linda lucía manuel
    maria marie maría mary michael michel monika nathalie patricia paul peter pierre richard robert sabine
    sarah sophie stefan susan thomas ursula william wolfgang
"""
_FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    hoffmann johnson jones laurent lefebvre lópez martin martínez meyer miller moore moreau müller petit pérez
    rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner weber williams wilson
"""
_STREET_TYPES = "allee ave avenida avenue boulevard calle drive lane platz plaza rd road rue straße street"
_MAIL_DOMAINS = "com de edu es fr gmail gmx gov hotmail io net org outlook uk yahoo"
_CARD_ISSUERS = "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 64 65"
_DIALLING_PREFIXES = "+ ( 0"
_ROUTED_NETWORKS = "2001: 2002: 2003: 24 26 28 2a 2c fd fe80:"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
_KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"

# Context keywords indicating that the following number or code is not PII.
_NON_PII_KEYWORDS = frozenset(
    "build checksum commit doi invoice isbn md5 order serial sha sha1 sha256 version".split()
)
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3

_WORD = re.compile(r"[^\W_]+")
_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_CAPITALISED = f"{_UPPER}{_LOWER}{{1,24}}+"
_LEADING_STREET_TYPE = "(?: (?:avenue|calle|rue)(?: de| du| la){0,2})"
_MASKED_AT = r" ?[\[(]at[\])] ?"
_MASKED_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


class Candidate(NamedTuple):
    span: Span
    features: tuple[int, ...]
    votes: tuple[int, ...]


def _make_predicate_labeler(
    predicate: Callable[[str], object], passed: int = FOR, failed: int = AGAINST
) -> Labeler:
    return lambda value: passed if predicate(value) else failed


def _make_regex_labeler(
    pattern: str, passed: int = FOR, failed: int = AGAINST
) -> Labeler:
    return _make_predicate_labeler(re.compile(pattern).fullmatch, passed, failed)


def _make_prefix_labeler(prefixes: str, failed: int = AGAINST) -> Labeler:
    known_prefixes = tuple(prefixes.split())
    return _make_predicate_labeler(
        lambda value: value.startswith(known_prefixes), failed=failed
    )


def _make_gazetteer_labeler(
    words: str, word_slice: slice = slice(None), failed: int = AGAINST
) -> Labeler:
    vocab = frozenset(words.split())
    return _make_predicate_labeler(
        lambda value: vocab.intersection(_WORD.findall(value.lower())[word_slice]),
        failed=failed,
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _has_iban_checksum(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _looks_random(value: str) -> bool:
    return (
        len(set(value)) >= 10
        and len(re.findall(r"[0-9]+|[A-Z]+|[a-z]+", value)) >= len(value) / 4
    )


@dataclass(frozen=True)
class _EntitySpec:
    """Detection rules for one entity type. ``needs`` is a cheap prefilter run before the ``loose`` regex."""

    name: str
    loose: re.Pattern
    pattern: Labeler
    check: Labeler
    gazetteer: Labeler
    cues: str
    needs: Callable[[str], bool] = has_digit

    def votes(self, value: str, left_context: str) -> tuple[int, ...]:
        words = set(_WORD.findall(left_context.lower())[-_CONTEXT_WORDS:])
        context_vote = (
            FOR
            if words & set(self.cues.split())
            else AGAINST if words & _NON_PII_KEYWORDS else ABSTAIN
        )
        return (
            self.pattern(value),
            self.check(value),
            self.gazetteer(value),
            context_vote,
        )


# Most candidate patterns put the lookbehind after the first character so the regex engine can skip ahead.
_ENTITY_SPECS = (
    _EntitySpec(
        "email",
        re.compile(
            rf"(?<![\w.+-])[\w.+-]++{_MASKED_AT}[\w-]++(?:{_MASKED_DOT}[\w-]++)++"
        ),
        pattern=_make_regex_labeler(rf".*{_MASKED_DOT}[A-Za-z]{{2,6}}"),
        check=_make_predicate_labeler(lambda value: len(value) <= 254, passed=ABSTAIN),
        gazetteer=_make_gazetteer_labeler(_MAIL_DOMAINS, slice(-2, None)),
        cues="contact correo courriel email mail write",
        needs=lambda text: "at]" in text or "at)" in text,
    ),
    _EntitySpec(
        "ip",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?![\w:])"),
        pattern=_make_regex_labeler(r"\w{4}:.*\w"),
        check=_make_predicate_labeler(_is_ipv6),
        gazetteer=_make_prefix_labeler(_ROUTED_NETWORKS),
        cues="address client host ip ipv6",
        needs=lambda text: text.count(":") > 1 and has_digit(text),
    ),
    _EntitySpec(
        "card",
        re.compile(
            r"[0-9](?<![\w.].)[0-9]{3}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,4}+(?!\w)"
        ),
        pattern=_make_regex_labeler(
            r"[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13}"
        ),
        check=_make_predicate_labeler(lambda value: passes_luhn(extract_digits(value))),
        gazetteer=_make_prefix_labeler(_CARD_ISSUERS),
        cues="amex card carte credit karte kreditkarte mastercard tarjeta visa",
    ),
    _EntitySpec(
        "phone",
        re.compile(
            r"[+(0-9](?<![\w.+(-].)(?:[ ./()-]{0,2}[0-9]){7,14}+(?![ .-]?[0-9]|\w)"
        ),
        pattern=_make_regex_labeler(
            r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\(?0\d{1,4}\)?(?:[ ./-]\d{2,8}){1,4}"
        ),
        check=_make_predicate_labeler(
            lambda value: 10 <= len(extract_digits(value)) <= 13, passed=ABSTAIN
        ),
        gazetteer=_make_prefix_labeler(_DIALLING_PREFIXES, failed=ABSTAIN),
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    _EntitySpec(
        "national_id",
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
        pattern=_make_regex_labeler(r"...-..-....", failed=ABSTAIN),
        check=_make_regex_labeler(r"(?!000|666|9)....(?!00)...(?!0000)...."),
        gazetteer=lambda value: ABSTAIN,
        cues="security social ssn taxpayer",
    ),
    _EntitySpec(
        "iban",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
        ),
        pattern=_make_regex_labeler(r".{4,10}(?: ?[0-9]){6}.*"),
        check=_make_predicate_labeler(_has_iban_checksum),
        gazetteer=_make_prefix_labeler(_IBAN_COUNTRIES),
        cues="account bank compte cuenta iban konto",
    ),
    _EntitySpec(
        "secret",
        re.compile(r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,200}+(?![\w-])"),
        pattern=_make_regex_labeler(
            r"[0-9_-]+|[a-z0-9]+(?:[_-][a-z0-9]+){3,}", passed=AGAINST, failed=ABSTAIN
        ),
        check=_make_predicate_labeler(_looks_random),
        gazetteer=_make_prefix_labeler(_KEY_PREFIXES),
        cues="apikey bearer key passwd password secret token",
    ),
    _EntitySpec(
        "name",
        re.compile(
            rf"{_UPPER}(?<!\w.)(?={_LOWER}{{1,24}}+ (?:{_UPPER}\. )?({_CAPITALISED})(?!\w))"
        ),
        pattern=_make_regex_labeler(r"(\w+) \1", passed=AGAINST, failed=ABSTAIN),
        check=_make_gazetteer_labeler(_FAMILY_NAMES, slice(-1, None)),
        gazetteer=_make_gazetteer_labeler(_GIVEN_NAMES, slice(1)),
        cues="dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora signed",
        needs=bool,
    ),
    _EntitySpec(
        "address",
        re.compile(
            rf"[0-9](?<![\w.].)[0-9]{{0,4}}+{_LEADING_STREET_TYPE}?(?: {_CAPITALISED}){{1,3}}"
        ),
        pattern=_make_regex_labeler(r"[1-9][0-9]*(?: \w+){2,}", passed=ABSTAIN),
        check=lambda value: ABSTAIN,
        gazetteer=_make_gazetteer_labeler(_STREET_TYPES),
        cues="address adresse dirección live lives resides",
    ),
)

KINDS = tuple(spec.name for spec in _ENTITY_SPECS)


def find_candidates(text: str, certain_spans: Sequence[Span]) -> Iterator[Candidate]:
    """Yield candidates that do not overlap ``certain_spans``. Candidates may overlap each other."""
    covered = coverage(text, certain_spans)
    for spec in _ENTITY_SPECS:
        for match in spec.loose.finditer(text) if spec.needs(text) else ():
            # Patterns that use a lookahead to allow overlapping matches mark the span end with a capture group.
            start = match.start()
            end = match.end(match.lastindex or 0)
            if not any(covered[start:end]):
                value = text[start:end]
                left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
                features = _extract_features(
                    value, left_context.rstrip(" ")[-1:], text[end : end + 1]
                )
                yield Candidate(
                    Span(spec.name, start, end),
                    features,
                    spec.votes(value, left_context),
                )


def coverage(text: str, spans: Sequence[Span]) -> bytearray:
    """Return a per-character mask that is 1 inside a span and 0 elsewhere."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _extract_features(value: str, prev_char: str, next_char: str) -> tuple[int, ...]:
    def classify_char(char: str) -> int:
        return (
            0
            if not char.strip()
            else 1 if char.isalnum() else 2 if char in ".,;!?" else 3
        )

    raw_levels = (
        len(value) // 8,
        FEATURE_LEVELS * len(extract_digits(value)) // len(value),
        value.count(" "),
    )
    levels = (min(level, FEATURE_LEVELS - 1) for level in raw_levels)
    return *levels, classify_char(prev_char), classify_char(next_char)
