"""Detect the kinds of PII that a regex and a validator can recognize without context.

Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped, and
its substrings are not retried. Every search runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind keeps the search from restarting at every digit of a long number.
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def find_pattern_spans(text: bytes) -> list[Span]:
    """Return the validated pattern matches in UTF-8 ``text``, with byte offsets."""
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        matches = pattern.finditer(text)
        spans += [Span(*match.span(), kind) for match in matches if is_valid(match[0])]
    return spans


def _find_emails(text: bytes) -> Iterator[Span]:
    """Match domains first and scan backwards, since almost any word could start an address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: bytes) -> bool:
    octets = [octet.lstrip(b"0").zfill(3) for octet in match.split(b".")]
    return all(len(octet) == 3 and octet <= b"255" for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = _digits(match)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_terms = (
        (digit - ord("0")) * (1 + i % 2) for i, digit in enumerate(digits[::-1])
    )
    return sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_digits(match)) <= 15


def _digits(match: bytes) -> bytes:
    return match.translate(None, b"+ ().-")
