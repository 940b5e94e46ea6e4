"""Rule-based PII detection using regexes and checksums. Each search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
# Every pattern below requires at least one of these characters to match.
RULE_PREFILTER_PATTERN = "[0-9@]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A labelled text span with offsets in code points. ``stop`` is exclusive."""

    kind: str
    start: int
    stop: int


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each rule that pass validation, in ``RULE_KINDS`` order."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backward from each domain to avoid trying every start position in a long word.
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15
