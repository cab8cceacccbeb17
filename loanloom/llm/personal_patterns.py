"""High-confidence PII detection using regexes and validators. Each search runs in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def extract_digits(text: str) -> str:
    return _NON_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def find_certain_spans(text: str) -> list[Span]:
    """Return each entity type's leftmost non-overlapping matches that are valid. Different types may overlap."""
    spans = list(_find_emails(text))
    if has_digit(text):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Matching the domain first and scanning back for the local part avoids testing every word."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15
