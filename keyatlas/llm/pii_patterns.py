"""Regex patterns and validators for high-confidence PII detection. All searches run in linear time."""

import re
from collections.abc import Callable, Iterator

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
# If a match fails at the start of a character run, it fails on every suffix too. Lookbehinds skip those attempts.
_EMAIL_HERE = re.compile(_EMAIL)
_EMAIL_FURTHER = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL_HERE.match(text, position) or _EMAIL_FURTHER.search(
        text, position
    ):
        yield match
        position = match.end()


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    digits = _digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_byte_sized_parts(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


# PII kind -> (required character used as a prefilter, match finder, validator).
PATTERNS: dict[
    str, tuple[str, Callable[[str], Iterator[re.Match]], Callable[[str], bool]]
] = {
    "email": ("@", _find_emails, bool),
    "ip": (".", _IP.finditer, has_byte_sized_parts),
    "card": (
        "",
        _CARD.finditer,
        lambda value: 16 <= len(_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": ("+", _PHONE.finditer, lambda value: 8 <= len(_digits(value)) <= 15),
}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each kind's leftmost non-overlapping matches, excluding invalid ones."""
    return [
        (kind, *match.span())
        for kind, (required_char, find_matches, is_valid) in PATTERNS.items()
        if required_char in text
        for match in find_matches(text)
        if is_valid(match[0])
    ]
