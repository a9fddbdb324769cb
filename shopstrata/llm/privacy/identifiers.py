"""Detect email addresses, IPv4 addresses, card numbers and phone numbers in plain text.

Every search runs in linear time, even on very long runs of letters or digits.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]*")
_DIGIT_PATTERN = re.compile(r"[0-9]")

# These consume as many digits as possible, so they can miss a number adjacent to another.
_GREEDY_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Common number formats, which match even next to another number.
_FORMAT_PATTERNS = {
    "card": re.compile(
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    "phone": re.compile(
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        r"|\+[0-9]{1,3}[ .-]?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
    ),
}


class Span(NamedTuple):
    """An identifier's kind and code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_literal_spans(text: str) -> list[Span]:
    """Return the valid, leftmost non-overlapping matches per kind, ordered by kind and start."""
    return [*_find_emails(text), *_find_numbers(text, _GREEDY_PATTERNS)]


def find_formatted_spans(text: str) -> list[Span]:
    """Return the spans of valid card and phone numbers written in a common format."""
    return list(_find_numbers(text, _FORMAT_PATTERNS))


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then scan backwards from its "@" for the local part."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        local_part_length = _LOCAL_PART_PATTERN.match(
            text[search_start:at_index][::-1]
        ).end()
        if local_part_length:
            yield Span("email", at_index - local_part_length, domain.end())
        search_start = domain.end() if local_part_length else at_index


def _find_numbers(text: str, patterns: dict[str, re.Pattern]) -> Iterator[Span]:
    if _DIGIT_PATTERN.search(text):
        for kind, pattern in patterns.items():
            valid_matches = (
                match for match in pattern.finditer(text) if _VALIDATORS[kind](match[0])
            )
            yield from (Span(kind, *match.span()) for match in valid_matches)


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = "".join(_DIGIT_PATTERN.findall(candidate))
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(candidate: str) -> bool:
    return 8 <= len(_DIGIT_PATTERN.findall(candidate)) <= 15


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_ip_address,
    "card": _is_card,
    "phone": _is_phone,
}
