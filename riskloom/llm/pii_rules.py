"""Rule-based detection of fixed-format PII. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET_PATTERN = re.compile(
    r"""(?i)(?:token|key|secret|password)[^\w\n]{1,12}([a-z0-9]{20,})"""
)

Span = tuple[str, int, int]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, anchoring the search on ``@`` to avoid attempting a match at every letter."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_card(found: str) -> bool:
    """Return whether the string has a payment card's length (13-19 digits) and passes the Luhn check."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def formatted_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping valid matches of each kind, ordered by kind and then start."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def secret_spans(text: str) -> list[Span]:
    """Find long alphanumeric values that contain a digit and follow a keyword such as 'token' or 'password'."""
    return [
        ("secret", *match.span(1))
        for match in _SECRET_PATTERN.finditer(text)
        if not match[1].isalpha()
    ]
