"""Tests for the scanners against reference regexes. All addresses, numbers and credentials here are fake."""

import base64
import hashlib
import re
import string
import time
import zlib

import pytest
from corpora import (
    index_by_key,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import collect_sorted_rows

from tillhouse.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    personal_data_finder,
    redact_personal_data,
)
from tillhouse.llm.queries import personal_data_report, secrets_report
from tillhouse.llm.secret_scan import find_secrets, redact_secrets, make_secret_finder

PERSONAL = personal_data_finder()
SECRETS = make_secret_finder()
SECRET_KINDS = ("assign", "access", "hex")


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def personal_by_patterns(text: str) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(d := extract_digits(value)) <= 19
            and passes_luhn(d),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def secrets_by_patterns(text: str) -> list[tuple]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    matches = [
        (kind, m, len(m[group]) >= min_len)
        for kind, (regex, group, min_len) in rules.items()
        for m in re.finditer(regex, text)
    ]
    return sorted(
        ((kind, *m.span()) for kind, m, long_enough in matches if long_enough),
        key=lambda span: span[1],
    )


def fragment_text_strategy(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=40).map("".join)


@settings(max_examples=3000, deadline=None, database=None)
@given(
    fragment_text_strategy(
        *"@@..+ -()aZ_é𝄞٣\n01",
        "255",
        "256",
        "1.2",
        "b.co",
        "4111",
        "4111111111111111",
        "+1 555 01",
    )
)
def test_anchor_expansion_matches_reference_regexes(text):
    assert [
        tuple(span) for span in PERSONAL(text) if span.kind in BASE_KINDS
    ] == personal_by_patterns(text)


@settings(max_examples=3000, deadline=None, database=None)
@given(
    fragment_text_strategy(
        *"=: \"'é𝄞gF",
        "Token",
        "secre",
        "token",
        "API_KEY",
        "passwd",
        "toKen",
        "AKIA",
        "akia",
        "0a" * 8,
        "Z9" * 3,
    )
)
def test_prefiltered_scan_matches_reference_regexes(text):
    assert [
        tuple(span) for span in SECRETS(text) if span.kind in SECRET_KINDS
    ] == secrets_by_patterns(text)


@pytest.mark.parametrize(
    ("query", "kinds", "by_patterns"),
    [
        (personal_data_report, BASE_KINDS, personal_by_patterns),
        (secrets_report, SECRET_KINDS, secrets_by_patterns),
    ],
)
def test_sample_reports_match_reference_regexes(
    spark, sample_dir, query, kinds, by_patterns
):
    actual = index_by_key(query(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        row, spans = actual.pop(doc["doc_id"]), by_patterns(doc["text"] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
    assert not actual


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 please",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("SSN 219-09-9999, ssn 000-12-3456", [("ssn", "219-09-9999")]),
        ("Account No. 12345678; acct 12", [("account", "12345678")]),
        ("Tel: (555) 010-0199. hotel 5550100199", [("local_phone", "(555) 010-0199")]),
        (
            "https://example.com/docs, https://example.com/users/kim.",
            [("url", "https://example.com/users/kim")],
        ),
        (
            "from 2001:db8::ff00:42 at 10:30:15 in std::add",
            [("ipv6", "2001:db8::ff00:42")],
        ),
        ("4111111111111111 2027 0101", [("adjoining_card", "4111111111111111")]),
        (
            "+1 (555) 010-0199 192.168.100.200",
            [("ip", "192.168.100.200"), ("adjoining_phone", "+1 (555) 010-0199")],
        ),
    ],
)
def test_detects_personal_data_from_context_and_boundaries(text, expected):
    assert [(kind, text[start:end]) for kind, start, end in PERSONAL(text)] == expected


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def make_fake_secrets() -> dict[str, str]:
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    random_part = "MadeUpForTest" + "X" * 17
    key = b"\x80" + bytes(range(32))
    checksummed_key = int.from_bytes(
        key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    )
    header = (
        base64.urlsafe_b64encode(b'{"typ":"JWT","alg":"none"}').decode().rstrip("=")
    )
    return {
        "checksummed_token": f"ghp_{random_part}{encode_base_n(zlib.crc32(random_part.encode()), base62, 6)}",
        "wallet_key": f"WIF: {encode_base_n(checksummed_key, re.sub('[0OIl]', '', base62), 51)}",
        "web_token": f"{header}.e30.made-up",
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nMade+Up\n-----END EC PRIVATE KEY-----",
    }


@pytest.mark.parametrize(("kind", "secret"), make_fake_secrets().items())
def test_detects_valid_tokens_and_ignores_corrupted_ones(kind, secret):
    assert SECRETS(f"é {secret} é") == [(kind, 2, 2 + len(secret))]
    assert SECRETS(f"{secret[:16]}z{secret[17:]}") == []


# These are fake credentials used only for testing.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"use glpat-{'MadeUp' * 4}.", [("service_token", f"glpat-{'MadeUp' * 4}")]),
        (
            f"AIza{'x' * 35} AIza{'x' * 36} task_live_{'x' * 24} xoxb-short",
            [("service_token", f"AIza{'x' * 35}")],
        ),
        (
            "postgres://kim:made-up@db.example.com/shop",
            [("url_password", "://kim:made-up@")],
        ),
        ("postgres://kim:${PASSWORD}@db http://example.com:123456/a@b", []),
    ],
    ids=range(4),
)
def test_detects_service_tokens_and_url_passwords(text, expected):
    assert [(kind, text[start:end]) for kind, start, end in SECRETS(text)] == expected


@pytest.mark.parametrize(
    "piece",
    "1|1.|1 |a@|+1|a:|f|token=|eyJ|iban |tel |http://|://a:|xoxb-|AIza".split("|"),
)
def test_scans_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    for scan in (PERSONAL, SECRETS):
        scan(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = "é" * 1_000_000 + " kim@example.com secret=" + "0f" * 16
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [None, "", "clean", long_text, long_text], [None, 1, 2, 3, 3]
        )
    )
    for scan, expected in (
        (find_personal_data, [1_000_001]),
        (find_secrets, [1_000_017, 1_000_024]),
    ):
        actual = collect_sorted_rows(scan(docs), "doc_id", "spans.start", "size")
        assert actual == [
            (None, [], "mine"),
            (1, [], "mine"),
            (2, [], "mine"),
            *[(3, expected, "mine")] * 2,
        ]
        assert scan(make_documents_df(spark, [])).collect() == []
    redacted = collect_sorted_rows(
        redact_secrets(redact_personal_data(docs)), "RIGHT(text, 18)", "spans"
    )
    assert redacted == [
        (None, "mine"),
        ("", "mine"),
        ("clean", "mine"),
        *[("é <EMAIL> <ASSIGN>", "mine")] * 2,
    ]
