"""Secret detection in three stages: a keyword prefilter, regexes anchored at keyword hits, and checksum validation."""

import base64
import hashlib
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.llm.spans import (
    Span,
    SpanFinder,
    build_keyword_automaton,
    with_spans,
    with_spans_redacted,
)
from tillhouse.llm.texts import to_ascii_bytes

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(character for character in _BASE62 if character not in "0OIl")

# Hex strings have no keyword, so the prefilter also scans a view of the text with every hex digit mapped to "H".
_HEX_VIEW = bytes(
    ord("H" if chr(byte) in "0123456789abcdef" else " ") for byte in range(256)
)
_HEX_KEYWORD = "H" * 32


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: ``pattern`` is matched where a lowercase keyword starts, then validated by ``accepts``."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _has_valid_crc32(match: re.Match) -> bool:
    """Check that the token ends with the CRC-32 of its random part, encoded as six base-62 digits."""
    return zlib.crc32(match[1].encode()) == _number(match[2], _BASE62)


def _has_valid_base58check(match: re.Match) -> bool:
    """Validate Base58Check encoding: version byte 0x80, the key, and a four-byte double SHA-256 checksum of both."""
    number = _number(match[1], _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        data[0] == 0x80
        and hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]
    )


def _has_jwt_alg_header(match: re.Match) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match[1] + "=="))
    except (ValueError, RecursionError):
        return False


def _number(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


# Generic patterns that need no checksum. RULES adds the published formats of common tokens and keys.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[1]) >= 8,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule("hex", (_HEX_KEYWORD,), r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "checksummed_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})\b",
        _has_valid_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("wif", "privkey", "private key", "private_key"),
        rf"""(?i:wif|privkey|private[ _]key)["':=\x20]{{1,8}}([5KL][{_BASE58}]{{50,51}})\b""",
        _has_valid_base58check,
    ),
    SecretRule(
        "web_token",
        ("eyj",),
        r"(eyJ[\w-]+)(\.[\w-]+\.[\w-]+)?",
        lambda match: bool(match[2]) and _has_jwt_alg_header(match),
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]|-(?!----))*+-----END \1-----",
    ),
    SecretRule(
        "service_token",
        ("xoxb-", "xoxp-", "sk_live_", "rk_live_", "glpat-", "github_pat_", "aiza"),
        r"\b(?:(?:xox[bp]-|[sr]k_live_|glpat-|github_pat_)[\w-]{20,}|AIza[\w-]{35}(?![\w-]))",
    ),
    # Passwords embedded in URLs, excluding variables and placeholders.
    SecretRule("url_password", ("://",), r"://[\w.%+-]*:[\w.%+~!=-]{6,}@"),
)


def find_secrets(
    docs: DataFrame, *, rules: tuple[SecretRule, ...] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start`` and ``end`` of each secret, sorted by start offset, then rule order.

    Matches of the same rule never overlap: the leftmost takes precedence, even if it then fails validation. Matches of
    different rules may overlap. Each text is scanned independently and in full, with null treated as an empty string.
    An existing ``spans`` column is overwritten and all others are preserved. Empty input gives empty output.
    """
    return with_spans(docs, lambda: make_secret_finder(rules), text_column)


def redact_secrets(
    docs: DataFrame, *, rules: tuple[SecretRule, ...] = RULES, text_column: str = "text"
) -> DataFrame:
    """Replace each secret with a placeholder such as ``<HEX>``. Nulls and texts without secrets are unchanged."""
    return with_spans_redacted(docs, lambda: make_secret_finder(rules), text_column)


def make_secret_finder(rules: tuple[SecretRule, ...] = RULES) -> SpanFinder:
    """Return a function that finds secret spans in a single text."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[keyword].append(rule_id)
    automaton = build_keyword_automaton(
        {
            keyword: (len(keyword), rule_ids)
            for keyword, rule_ids in rule_ids_by_keyword.items()
        }
    )

    def find_spans(text: str) -> list[Span]:
        ascii_bytes = to_ascii_bytes(text)
        last_match_ends, matches = [0] * len(rules), []
        for view in (ascii_bytes.lower(), ascii_bytes.translate(_HEX_VIEW)):
            for last_index, (length, rule_ids) in automaton.iter(view.decode()):
                start = last_index + 1 - length
                for rule_id in rule_ids:
                    if start >= last_match_ends[rule_id] and (
                        match := patterns[rule_id].match(text, start)
                    ):
                        last_match_ends[rule_id] = match.end()
                        if rules[rule_id].accepts(match):
                            matches.append((start, rule_id, match.end()))
        return [
            Span(rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    return find_spans
