"""Regex patterns for fixed-format PII: e-mail and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

from jobquarry.llm.crf import Span

# Every valid match contains at least one of these characters.
PREFILTER_PATTERN = "[@0-9]"

# A match only counts if its capture group matched. Letting the others consume their whole run of
# characters gives the same results and keeps the search linear on very long words or numbers.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    for kind, pattern in PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and is_plausible(kind, match[0]):
                    yield Span(kind, *match.span())


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value passes validation for its kind. Kinds without a check always pass."""
    numbers = re.findall("[0-9]+", value)
    digits = "".join(numbers)
    if kind == "email":
        return "." in value
    if kind == "ip":
        return ":" in value or all(int(n.lstrip("0")[:4] or 0) <= 255 for n in numbers)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
