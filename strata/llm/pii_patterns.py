"""Regex detection of PII in standard formats, and validation of model-predicted spans."""

from __future__ import annotations

import ipaddress
import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# A match counts only if its ``rest`` group matched. Making the group optional consumes a failing
# run of characters in one step; retrying from each position would take quadratic time.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"
    ),
    "ip": re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
}
_DIGIT_PATTERN = re.compile("[0-9]")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"\w ?(@|[(\[]at[)\]]) ?[\w-]+ ?(\.|[(\[]dot[)\]]) ?\w", re.IGNORECASE
)


def find_pattern_spans(text: str, verify_cards: bool = True) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start and kind."""
    kinds = ["email"] * ("@" in text) + ["ip", "card", "phone"] * bool(
        _DIGIT_PATTERN.search(text)
    )
    return in_order(
        [
            Span(kind, *match.span())
            for kind in kinds
            for match in _PATTERNS[kind].finditer(text)
            if match["rest"] and _is_valid(kind, match[0], verify_cards)
        ]
    )


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def is_plausible(text: str, span: Span) -> bool:
    """Return whether a span lies on word boundaries and could be PII of its kind in any format."""
    value = text[span.start : span.end]
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    if span.kind == "email":
        return _OBFUSCATED_EMAIL_PATTERN.search(value) is not None
    if span.kind == "ip":
        return _is_ip_address(value.replace("[.]", "."))
    return not any(map(str.isalpha, value)) and _is_valid(
        span.kind, value, verify_cards=True
    )


def _is_valid(kind: str, value: str, verify_cards: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    digits = [int(digit) for digit in _DIGIT_PATTERN.findall(value)]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return 14 <= len(digits) <= 19 and (not verify_cards or _passes_luhn(digits))


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False
