"""Extract candidate PII spans from text and compute their classifier features. This code runs on executors.

Offsets are in code points, and end offsets are exclusive. Every regex runs in linear time on any input.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")

# Text that does not match this pattern contains no spans of any kind.
PREFILTER_PATTERN = r"""(?i)[0-9@]|[=:] ?["']|::|[\[(]at[\])]| dot """


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?(?:@|\[at\]|\(at\)) ?)"
_DOT = r"(?:\.| ?(?:\[dot\]|\(dot\)) ?| dot )"
_LOOSE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])[\w.%+-]++(?:{_AT}| at (?=[\w-]++ dot ))[\w-]++(?:{_DOT}[\w-]++)++"
        ),
    ),
    (
        "ip",
        re.compile(
            r"(?i)(?<![\w:])(?=[a-f:]*(?:[0-9]|::))(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"
        ),
    ),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(
            r"(?a)(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[\w+/-]{16,}+={0,2}"
        ),
    ),
    ("secret", re.compile(r"""[=:] ?["']([^\s"']{6,}+)(?=["'])""")),
]
_NUMBER_RUN_PATTERN = re.compile(r"[+(]?[0-9]++(?:(?:\) ?| ?\(|[ ./-])[0-9]++)*+")
_NUMBER_GROUP_PATTERN = re.compile(r"[+(]?([0-9]+)")
# Allowed digit counts for each numeric kind, and the maximum number of digit groups in a candidate.
_DIGIT_COUNT_RANGES = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_MAX_NUMBER_GROUPS = 6

# Context words that indicate each PII kind or a non-PII number, in English, French, German and Spanish.
CUE_WORDS = {
    "email": "email mail contact write courriel kontakt correo",
    "ip": "ip host server client address adresse servidor",
    "card": "card visa mastercard amex credit carte karte kreditkarte tarjeta",
    "phone": "phone tel call mobile fax téléphone portable telefon handy teléfono móvil",
    "iban": "iban account bank compte konto cuenta",
    "ssn": "ssn social taxpayer",
    "secret": "key token secret password passwd pwd auth bearer passe passwort clave contraseña",
}
NON_PII_WORDS = """order invoice isbn ean sku serial tracking ticket ref id item version build commit sha md5 checksum
    digest total price date time timestamp name title commande facture bestellung rechnung pedido factura"""

_CUE_WORD_SETS = {kind: frozenset(words.split()) for kind, words in CUE_WORDS.items()}
_NON_PII_WORD_SET = frozenset(NON_PII_WORDS.split())
_CONTEXT_CHARS = 32
_CONTEXT_WORDS = 3
_PUNCTUATION_CHARS = " -./:(+_@["


def find_base_spans(text: str) -> list[Span]:
    """Return the spans that match a strict PII format. Within each kind, matches are leftmost and non-overlapping.

    A match that fails validation is dropped entirely: an IP address with an octet above 255, a card number without
    14 to 19 digits and a valid Luhn checksum, or an international phone number without 10 to 15 digits.
    """
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _STRICT_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    return [
        *_find_strict_emails(text),
        *(span for span in spans if _is_valid(span.kind, text[span.start : span.end])),
    ]


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and the same range may be yielded for several kinds."""
    for kind, pattern in _LOOSE_PATTERNS:
        yield from (
            Span(kind, *match.span(pattern.groups)) for match in pattern.finditer(text)
        )
    # Adjacent numbers match as a single run, so check every short window of consecutive digit groups.
    for run in _NUMBER_RUN_PATTERN.finditer(text):
        recent_groups: list[re.Match] = []
        for last_group in _NUMBER_GROUP_PATTERN.finditer(text, *run.span()):
            recent_groups = [last_group, *recent_groups[: _MAX_NUMBER_GROUPS - 1]]
            n_digits = 0
            for first_group in recent_groups:
                n_digits += len(first_group[1])
                for kind, digit_counts in _DIGIT_COUNT_RANGES.items():
                    if n_digits in digit_counts:
                        yield Span(kind, first_group.start(), last_group.end())


def features(text: str, span: Span) -> list[float]:
    """Build the feature vector for a candidate span from its kind, format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 3]
    group_lens = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    digits = _extract_digits(value)
    context_words = re.findall(r"[^\W_]+", before.lower())[-_CONTEXT_WORDS:]
    return [
        *(span.kind == kind for kind in KINDS),
        _is_valid(span.kind, value),
        *(len(value), len(digits), len(digits) / len(value), int(digits[:1] or -1)),
        *(
            len(group_lens),
            group_lens[0],
            group_lens[len(group_lens) > 1],
            group_lens[-1],
            min(group_lens),
            max(group_lens),
        ),
        *(value.count(char) for char in _PUNCTUATION_CHARS),
        *(
            value != value.lower(),
            value != value.upper(),
            not value.strip(string.hexdigits),
        ),
        *(
            not _CUE_WORD_SETS[span.kind].isdisjoint(context_words),
            not _NON_PII_WORD_SET.isdisjoint(context_words),
        ),
        *(_continuation_score(before[:-4:-1]), _continuation_score(after)),
        *(before.endswith(("'", '"')), before.rstrip("'\" ").endswith(("=", ":"))),
    ]


def luhn_sum(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_strict_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part. A forward search would take quadratic time."""
    prev_domain_start = prev_match_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_domain_start, prev_match_end)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, prev_match_end := domain.end())
        prev_domain_start = domain.start()


def _is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the length, range or checksum validation for its kind."""
    digits = _extract_digits(value)
    match kind:
        case "card":
            return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 10 <= len(digits) <= 15
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255
                for octet in re.findall("[0-9]+", value)
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ssn":
            return (
                "001" <= digits[:3] < "900"
                and digits[:3] != "666"
                and int(digits[3:5]) * int(digits[5:]) > 0
            )
        case "email":
            return value[-2:].isalpha()
    return len(set(value)) >= 10


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _continuation_score(adjacent_chars: str) -> int:
    """Score from 0 to 3 how likely the characters next to a span (nearest first) are to be part of the same value."""
    if adjacent_chars[:1].isalnum():
        return 3
    if not adjacent_chars.lstrip(" ()./:,-")[:1].isdigit():
        return 0
    return 1 if adjacent_chars[0] == " " else 2
