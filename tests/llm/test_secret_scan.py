"""Tests for secret scanning. All credentials are synthetic or published examples and grant no access."""

import base64
import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm.secret_scan import (
    GENERIC_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import documents, text_of
from tests.support import collect_sorted_rows

SCANNER = SecretScanner()
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    "secre",
    "toKen",
    "toKen",
    "API_key",
    "passwd",
    "=",
    ": '",
    " ",
    "AKIA",
    "0123abcd",
    "XYZ7890",
    "😀",
    "İ",
]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def make_crc32_token(prefix):
    body = "MadeUpForThisTest" + "x" * 13
    return (
        prefix
        + body
        + encode_base_n(
            zlib.crc32(body.encode()),
            string.digits + string.ascii_letters.swapcase(),
            6,
        )
    )


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(41) + b"\0" + b"made up".ljust(32)
    number = int.from_bytes(
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return encode_base_n(
        number,
        re.sub("[0OIl]", "", string.digits + string.ascii_letters.swapcase()),
        111,
    )


def make_pgp_block():
    # 21CF02 is the published CRC-24 check value for "123456789".
    body = base64.b64encode(b"123456789").decode()
    checksum = base64.b64encode(bytes.fromhex("21cf02")).decode()
    return f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nComment: x\n\n{body}\n={checksum}\n-----END PGP PRIVATE KEY BLOCK-----"


GRAFANA_TOKEN_BODY = "glsa_" + "MadeUpForThisTest".ljust(32, "x")
CHECKSUM_CASES = [
    ("github_token", make_crc32_token("ghp_"), 20),
    ("npm_token", make_crc32_token("npm_"), 20),
    (
        "grafana_token",
        f"{GRAFANA_TOKEN_BODY}_{zlib.crc32(GRAFANA_TOKEN_BODY.encode()).to_bytes(4, 'little').hex()}",
        20,
    ),
    ("wallet_key", wallet_key(), 60),
    ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX", 30),
    ("pgp_key", make_pgp_block(), 52),
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_keyword_anchored_scan_matches_full_regex_search(text):
    expected = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    assert SecretScanner(GENERIC_RULES).scan(text) == [
        (kind, start, end, False) for start, _, kind, end in expected
    ]


@pytest.mark.parametrize(
    "kind, secret, place", CHECKSUM_CASES, ids=[kind for kind, _, _ in CHECKSUM_CASES]
)
def test_checksum_accepts_valid_secret_and_rejects_corrupted_secret(
    kind, secret, place
):
    assert SCANNER.scan(f"é😀 {secret}.") == [(kind, 3, 3 + len(secret), True)]
    assert (
        SCANNER.scan(
            secret[:place]
            + ("Q" if secret[place] != "Q" else "P")
            + secret[place + 1 :]
        )
        == []
    )


def test_formats_without_checksum_are_reported_as_unverified():
    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    secrets = {
        "web_token": f"{header}.madeupbody.{'made-up-' * 3}",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----",
        "stripe_key": "sk_live_" + "MadeUp" * 4,
        "google_key": "AIza" + "MadeUpX" * 5,
    }
    assert [SCANNER.scan(text) for text in secrets.values()] == [
        [(k, 0, len(v), False)] for k, v in secrets.items()
    ]
    assert SCANNER.scan("db://me:made-up@host") == [("url_password", 8, 15, False)]
    assert (
        SCANNER.scan(f"eyJnotaheader.madeupbody.{'made-up-' * 3} https://host:8080/a@b")
        == []
    )


@pytest.mark.parametrize(
    "unit", ["eyJ", "token ", "-----BEGIN PRIVATE KEY-----", "://a:", "ghp_", "AKIa"]
)
def test_repeated_keywords_are_scanned_in_linear_time(unit):
    assert SCANNER.scan(unit * 100_000) == []


def test_detects_and_redacts_secrets_in_long_texts_and_preserves_other_content(spark):
    long_text = text_of(1, 200_000)
    clean_rows = [(1, None), (2, ""), (None, "a token of thanks")]
    docs = documents(
        spark, clean_rows + [(3, f"{long_text} password = {'0123abcd' * 3}!")] * 2
    )
    kinds = docs.select("doc_id", find_secrets("text").kind)
    assert collect_sorted_rows(kinds) == [
        (None, []),
        (1, []),
        (2, []),
        (3, ["assign", "hex"]),
        (3, ["assign", "hex"]),
    ]
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert collect_sorted_rows(redacted, "doc_id", "text") == [
        clean_rows[2],
        *clean_rows[:2],
        *[(3, f"{long_text} [SECRET]!")] * 2,
    ]
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_redaction_preserves_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT concat(cast(X'FF20' AS STRING), repeat('ab', 8)) AS text")
    assert collect_sorted_rows(
        redact_secrets(docs).selectExpr("cast(text AS BINARY)")
    ) == [(b"\xff [SECRET]",)]
