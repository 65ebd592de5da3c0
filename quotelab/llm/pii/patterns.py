"""Regex-based detection of PII in standard formats. Every search is linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
EMAIL_AT_BOUNDARY_PATTERN = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL_PATTERN.pattern)
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches, trying only the end of the previous match and the start of each run of local-part characters."""
    match = EMAIL_AT_BOUNDARY_PATTERN.search(text) if "@" in text else None
    while match:
        yield match
        match = EMAIL_PATTERN.match(
            text, match.end()
        ) or EMAIL_AT_BOUNDARY_PATTERN.search(text, match.end())


def _is_valid_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_card(digits: list[int]) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, ordered by kind and start.

    Matches that fail validation are dropped.
    """
    matches = {
        "email": _find_emails(text),
        "ip": (
            match for match in IP_PATTERN.finditer(text) if _is_valid_ipv4(match[0])
        ),
        "card": (
            match
            for match in CARD_PATTERN.finditer(text)
            if _is_card(extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in PHONE_PATTERN.finditer(text)
            if 8 <= len(extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in PII_KINDS for match in matches[kind]]
