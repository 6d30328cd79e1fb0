"""Rule-based PII detection. The matches seed the bootstrap.

Each kind is matched independently, leftmost first and without overlaps. A match that fails
validation is discarded without retrying a shorter match. All rules run in linear time.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def rule_spans(text: str) -> list[Span]:
    """Return each match's kind, start and end in code points, in ``KINDS`` order, then by start."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in _VALIDATED_RULES:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain; a forward search can be quadratic."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = start + 1


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


_VALIDATED_RULES = (
    ("ip", _IP_PATTERN, _is_ip_address),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)
