"""Detect fixed-format PII and candidate identifiers in a single text."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches a number with optional separators, or a whole token containing a digit or an at sign.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@.+-])(?=\(?[\w.+-]*?[0-9@])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9])+(?![\w@]|[.+-]\w)|[\w@][\w@.+-]*\w)"
)
_MIN_CANDIDATE_LENGTH = 7
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+")
_CONTEXT_CHARACTERS = 64


class Span(NamedTuple):
    """A half-open range of code points in a text. ``kind`` is None for unclassified candidates."""

    start: int
    end: int
    kind: str | None


def find_fixed_format_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type that pass its validator.

    Runs in linear time, even on long runs of letters or digits.
    """
    yield from _find_emails(text)
    detectors: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
        ("ip", _IP_PATTERN, _has_valid_octets),
        ("card", _CARD_PATTERN, _passes_luhn),
        (
            "phone",
            _PHONE_PATTERN,
            lambda number: 10 <= len(_extract_digits(number)) <= 15,
        ),
    ]
    for kind, pattern, is_valid in detectors:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(*match.span(), kind)


def find_candidate_spans(text: str, known: list[Span]) -> Iterator[Span]:
    """Yield identifier-like spans that do not overlap any ``known`` span."""
    covered = bytearray(len(text))
    for start, end, _ in known:
        covered[start:end] = b"\x01" * (end - start)
    for match in _CANDIDATE_PATTERN.finditer(text):
        if (
            len(match[0]) >= _MIN_CANDIDATE_LENGTH
            and covered.find(1, *match.span()) < 0
        ):
            yield Span(*match.span(), None)


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return a span's same-line context patterns, such as ``at _``, ``me at _``, ``at _ or``."""
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rpartition(
        "\n"
    )[2]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left = _tokenize_context(before)[-2:]
    right = _tokenize_context(after)[:1]
    patterns = ([*left[-1:], "_"], [*left, "_"], [*left[-1:], "_", *right])
    return list(dict.fromkeys(map(" ".join, patterns))) if left else []


def _tokenize_context(text: str) -> list[str]:
    return [
        "0" if word.isdigit() else word
        for word in _CONTEXT_WORD_PATTERN.findall(text.lower())
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backward from each at sign, to avoid trying every start position."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _passes_luhn(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
