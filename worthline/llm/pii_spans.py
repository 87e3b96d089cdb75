"""PII span extraction: strict pattern matches, candidate spans and candidate features."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Keywords that typically precede each kind of PII, and those that precede similar non-PII values.
CONTEXT_KEYWORDS = {
    "email": ("contact", "correo", "courriel", "email", "mail", "reach", "write"),
    "ip": ("address", "client", "host", "ip", "login", "visitor"),
    "card": (
        "amex",
        "card",
        "carte",
        "karte",
        "mastercard",
        "payment",
        "tarjeta",
        "visa",
    ),
    "phone": (
        "call",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
}
NON_PII_KEYWORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "total",
    "tracking",
    "version",
)
UNITS = ("bytes", "dollars", "eur", "euros", "km", "people", "shares", "usd")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DOT = r"(?:\.| dot | ?[\[({](?:dot|\.)[\])}] ?)"
_LOOSE_MAILBOX = rf"(?<![\w%+-])[\w%+-]++(?:{_DOT}[\w%+-]++){{0,4}}"
_LOOSE_DOMAIN = re.compile(
    rf"(?:@ ?| at |[\[({{]at[\])}}] ?)[\w-]++(?:{_DOT}[\w-]++)++", re.I
)
_LOOSE_EMAIL = re.compile(f"{_LOOSE_MAILBOX} ?{_LOOSE_DOMAIN.pattern}", re.I)
# The spelling of "@" and "." distinguishes an obfuscated address from "look at setup.py".
_SEPARATORS = tuple(map(re.compile, (" at ", r"[\[({]at", " dot ", r"[\[({](dot|\.)")))
_LOOSE_IP = re.compile(
    r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"
)
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)")
_NUMBER = re.compile(r"\+?\(?[0-9]++(?:(?:\)[.-]?|[./(-])[0-9]++)*+(?:\)(?= [0-9]))?")
_MAX_NUMBERS_PER_SPAN = 7
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20)}

_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])(?<!\b(?:no|nr)\.)(?<!\btel\.)\s+", re.I)
_CONTEXT_CHARACTERS = 32


class Span(NamedTuple):
    """A text span given as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return well-formed PII spans, using leftmost non-overlapping matches within each kind."""
    spans = list(_find_emails(text))
    if _has_digit(text):
        checks = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that could be PII. Candidates may overlap, and most are false positives."""
    if _LOOSE_DOMAIN.search(text):
        yield from (
            Span("email", *match.span()) for match in _LOOSE_EMAIL.finditer(text)
        )
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))
    if _has_digit(text):
        yield from (Span("ip", *match.span(1)) for match in _LOOSE_IP.finditer(text))
        yield from _find_number_runs(text)


def features(text: str, span: Span) -> list[int]:
    """Extract small integer features from a candidate's format and its sentence context."""
    value = text[span.start : span.end].lower()
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    lengths = [len(group) for group in groups]
    words = _WORD.findall(value) or [""]
    left_window = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    before = _SENTENCE_BREAK.split(left_window)[-1].rjust(2)
    after = _SENTENCE_BREAK.split(text[span.end : span.end + _CONTEXT_CHARACTERS])[
        0
    ].ljust(2)
    words_before = _WORD.findall(before.lower())[-3:]
    words_after = _WORD.findall(after.lower())[:1]
    return [
        *(span.kind == kind for kind in KINDS),
        *(len(value), len(digits), len(groups)),
        *(lengths[0], lengths[-1], min(lengths), max(lengths)),
        *(
            sum(map(len, words)),
            len(words[-1]),
            value[-1].isalpha(),
            int(digits[:1] or 0),
        ),
        *map(
            value.count, (" ", ".", "-", "/", ":", "::", "(", ")", "[", "+", "@", "dot")
        ),
        *(len(separator.findall(value)) for separator in _SEPARATORS),
        *(len(set(digits)), _is_card(value), all(map(_is_octet, groups))),
        *map(_character_class, before[-2:] + after[:2]),
        any(word in CONTEXT_KEYWORDS[span.kind] for word in words_before),
        any(word in NON_PII_KEYWORDS for word in words_before),
        any(word in UNITS for word in words_after),
    ]


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum total, which is a multiple of 10 for valid card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward scan is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _find_number_runs(text: str) -> Iterator[Span]:
    """Yield phone and card candidates from runs and sub-runs of numbers joined by single spaces."""
    run, end = [], 0
    for number in _NUMBER.finditer(text):
        continues_run = number.start() == end + 1 and text[end] == " "
        previous = run[: _MAX_NUMBERS_PER_SPAN - 1] if continues_run else []
        run, end = [
            (number.start(), len(_extract_digits(number[0]))),
            *previous,
        ], number.end()
        total_digits = 0
        for start, n_digits in run:
            total_digits += n_digits
            yield from (
                Span(kind, start, end)
                for kind, lengths in _DIGIT_COUNTS.items()
                if total_digits in lengths
            )


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_ip(value: str) -> bool:
    return all(map(_is_octet, value.split(".")))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _character_class(character: str) -> int:
    classes = (
        character.isspace(),
        character.isalpha(),
        character in ".,:;!?",
        character in "+()",
    )
    return (*classes, not character.isdigit(), True).index(True)
