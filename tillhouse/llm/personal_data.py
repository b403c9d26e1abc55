"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, colons, digits, URL schemes and context keywords.
A small parser for each kind then scans outward from its anchor to the candidate's boundaries and validates it.
Parsers never rescan text they have consumed, so the running time is linear in the text length.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tillhouse.llm.spans import (
    Span,
    SpanFinder,
    build_keyword_automaton,
    with_spans,
    with_spans_redacted,
)
from tillhouse.llm.texts import to_ascii_bytes

# Base kinds are detected by format alone; the others need a context keyword or further checks.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "adjoining_card",
    "adjoining_phone",
    "local_phone",
    "ipv6",
    "url",
    "iban",
    "ssn",
    "account",
)

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_lowercase)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IPV6_CHARS = _DIGITS | frozenset("abcdef:")
_URL_CHARS = _ALPHANUMERIC | frozenset("-._~:/?#@!$&*+,;=%")
_KEYWORD_SEPARATORS = frozenset(" \t:#=.")

# Substrings indicating that a URL identifies a person.
_PROFILE_URL_MARKERS = (
    "/~",
    "/@",
    "/user/",
    "/users/",
    "/profile/",
    "/people/",
    "/member/",
    "email=",
    "user=",
    "username=",
)

# A parser takes the lowercased text, its anchor's start and end offsets, and the lowest offset it may read. It returns
# the offset up to which it consumed the text, and the spans it found.
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]


def find_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add a ``spans`` column with each match's ``kind``, ``start`` and ``end``, sorted in KINDS order, then by start.

    - ``email``: a local part, an at-sign and two or more domain labels. ``ip``: four octets of at most 255.
    - ``card``: 13 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check.
    - ``phone``: a plus sign followed by 9 to 15 digits, with optional phone number punctuation.
    - ``adjoining_card``, ``adjoining_phone``: the same, within a longer digit sequence formed by an adjacent number.
    - ``ipv6``: an IPv6 address. ``url``: a URL that contains credentials or points to a user profile.
    - ``local_phone``, ``iban`` (with valid check digits), ``ssn`` and ``account``: numbers after a context keyword.

    Spans of the same kind never overlap: the leftmost match wins. Each row is scanned independently and in full, and
    null is treated as an empty string. An existing ``spans`` column is replaced and all other columns are preserved.
    Empty input produces empty output.
    """
    return with_spans(docs, personal_data_finder, text_column)


def redact_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Replace each match with a placeholder such as ``<EMAIL>``. Nulls and texts without matches are unchanged."""
    return with_spans_redacted(docs, personal_data_finder, text_column)


def personal_data_finder() -> SpanFinder:
    """Build a function that finds the personal data spans in a single text."""
    parsers_by_anchor = defaultdict(list)
    for parser, anchors in _ANCHORS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append(parser)
    automaton = build_keyword_automaton(
        {
            anchor: (len(anchor), parsers)
            for anchor, parsers in parsers_by_anchor.items()
        }
    )

    def find_spans(raw_text: str) -> list[Span]:
        text = to_ascii_bytes(raw_text).lower().decode()
        consumed_offsets, spans = defaultdict(int), []
        for last_index, (length, parsers) in automaton.iter(text):
            start = last_index + 1 - length
            for parser in parsers:
                if start >= consumed_offsets[parser]:
                    consumed_offsets[parser], matches = parser(
                        text, start, last_index + 1, consumed_offsets[parser]
                    )
                    spans += matches
        return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))

    return find_spans


def _parse_email(text: str, at_sign: int, after: int, floor: int) -> ParseResult:
    start = _scan_backward(text, at_sign, _EMAIL_LOCAL_CHARS, floor)
    labels = list(_iter_groups(text, after, _DOMAIN_LABEL_CHARS, "."))
    if start == at_sign or len(labels) < 2:
        return floor, []
    return labels[-1].stop, [Span("email", start, labels[-1].stop)]


def _parse_ipv4(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    groups = [
        group for _, group in zip(range(4), _iter_groups(text, start, _DIGITS, "."))
    ]
    if len(groups) < 4:
        return groups[-1].stop, []
    octets = [text[group].lstrip("0") for group in groups]
    return _make_parse_result(
        "ip",
        start,
        groups[-1].stop,
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_card(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    groups = list(_iter_groups(text, start, _DIGITS, " -"))
    end = groups[-1].stop
    if _is_card_number(text[start:end]):
        return end, [Span("card", start, end)]
    return end, [
        Span("adjoining_card", group.start, group.stop)
        for group in groups
        if _is_card_number(text[group])
    ]


def _parse_phone(text: str, start: int, after: int, _floor: int) -> ParseResult:
    if text[after : after + 1] not in _DIGITS:
        return after, []
    digit_ends = _digit_end_offsets(text, after)
    if len(digit_ends) <= 15:
        return _make_parse_result("phone", start, digit_ends[-1], len(digit_ends) >= 9)
    candidate_ends = [
        end
        for end in digit_ends[8:15]
        if text[end] == " " or text[end : end + 2] == ". "
    ]
    return digit_ends[-1], [
        Span("adjoining_phone", start, end) for end in candidate_ends[-1:]
    ]


def _parse_local_phone(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    start = _find_value_start(text, cue, after)
    if start is None or not (digit_ends := _digit_end_offsets(text, start)):
        return after, []
    return _make_parse_result(
        "local_phone", start, digit_ends[-1], 7 <= len(digit_ends) <= 15
    )


def _parse_ipv6(text: str, colon: int, after: int, floor: int) -> ParseResult:
    start = _scan_backward(text, colon, _IPV6_CHARS, floor)
    end = _scan_forward(text, after, _IPV6_CHARS)
    address = text[start:end]
    # Require three groups, as shorter matches are more often scoped names in source code, such as "add::dec".
    is_candidate = (
        _has_word_boundaries(text, start, end)
        and sum(map(bool, address.split(":"))) >= 3
    )
    return _make_parse_result("ipv6", start, end, is_candidate and _is_ipv6(address))


def _parse_url(text: str, start: int, after: int, _floor: int) -> ParseResult:
    schemeless_url = text[after : _scan_forward(text, after, _URL_CHARS)].rstrip(
        ".,;:!?"
    )
    is_personal = "@" in schemeless_url.partition("/")[0] or any(
        marker in schemeless_url for marker in _PROFILE_URL_MARKERS
    )
    return _make_parse_result("url", start, after + len(schemeless_url), is_personal)


def _parse_iban(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    """Parse an IBAN. It may be written in groups, so it ends at the first group that gives a valid mod-97 checksum."""
    start, iban = _find_value_start(text, cue, after), ""
    for group in () if start is None else _iter_groups(text, start, _ALPHANUMERIC, " "):
        iban += text[group]
        if len(iban) > 34:
            break
        if len(iban) >= 15 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return group.stop, [Span("iban", start, group.stop)]
    return after, []


def _parse_ssn(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    start, end, digits = _read_number_after_keyword(text, cue, after)
    is_valid = (
        len(digits) == 9
        and digits[:3] not in ("000", "666")
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return _make_parse_result("ssn", start, end, is_valid)


def _parse_account(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    start, end, digits = _read_number_after_keyword(text, cue, after)
    return _make_parse_result("account", start, end, 6 <= len(digits) <= 20)


_ANCHORS: dict[Parser, tuple[str, ...]] = {
    _parse_email: ("@",),
    _parse_ipv4: tuple(string.digits),
    _parse_card: tuple(string.digits),
    _parse_phone: ("+",),
    _parse_local_phone: ("tel", "telephone", "phone", "phone number", "mobile", "fax"),
    _parse_ipv6: (":",),
    _parse_url: ("http://", "https://", "ftp://", "ssh://"),
    _parse_iban: ("iban",),
    _parse_ssn: ("ssn", "social security number"),
    _parse_account: (
        "account number",
        "account no",
        "account #",
        "acct",
        "routing number",
        "customer number",
    ),
}


def _make_parse_result(kind: str, start: int, end: int, is_valid: bool) -> ParseResult:
    return end, [Span(kind, start, end)] if is_valid else []


def _scan_forward(text: str, offset: int, allowed_chars: frozenset[str]) -> int:
    while offset < len(text) and text[offset] in allowed_chars:
        offset += 1
    return offset


def _scan_backward(
    text: str, offset: int, allowed_chars: frozenset[str], floor: int
) -> int:
    while offset > floor and text[offset - 1] in allowed_chars:
        offset -= 1
    return offset


def _iter_groups(
    text: str, start: int, allowed_chars: frozenset[str], separators: str
) -> Iterator[slice]:
    """Yield a slice for each run of ``allowed_chars`` from ``start``, as long as single separators join the runs."""
    while (end := _scan_forward(text, start, allowed_chars)) > start:
        yield slice(start, end)
        if end == len(text) or text[end] not in separators:
            return
        start = end + 1


def _digit_end_offsets(text: str, start: int) -> list[int]:
    """Return the offset after each digit in the run of phone number characters beginning at ``start``."""
    return [
        offset + 1
        for offset in range(start, _scan_forward(text, start, _PHONE_CHARS))
        if text[offset] in _DIGITS
    ]


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        text[start - 1 : start] not in _ALPHANUMERIC
        and text[end : end + 1] not in _ALPHANUMERIC
    )


def _find_value_start(text: str, cue: int, after: int) -> int | None:
    """Return the offset of the value after the keyword at ``cue``, or None if the keyword is part of a longer word."""
    if text[cue - 1 : cue] in _ALPHANUMERIC or text[after : after + 1].isalpha():
        return None
    return _scan_forward(text, after, _KEYWORD_SEPARATORS)


def _read_number_after_keyword(text: str, cue: int, after: int) -> tuple[int, int, str]:
    """Return the start, end and digits of the number after a keyword. The digits are empty if there is no number."""
    start = _find_value_start(text, cue, after)
    groups = [] if start is None else list(_iter_groups(text, start, _DIGITS, " -"))
    return (
        (start, groups[-1].stop, "".join(text[group] for group in groups))
        if groups
        else (after, after, "")
    )


def _is_card_number(candidate: str) -> bool:
    digits = candidate.replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True
