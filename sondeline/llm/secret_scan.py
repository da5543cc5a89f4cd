"""Secret detection in three stages, each more expensive and run less often than the previous one.

1. An Aho-Corasick automaton finds the keywords of all rules in a single pass.
2. A rule's regex is evaluated only at positions where one of its keywords starts.
3. If the format embeds a checksum, a match is reported only if the checksum is valid.
"""

import base64
import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.llm import checksums, spans
from sondeline.llm.tasks import decode_utf8, encode_utf8, map_texts

Secret = tuple[str, int, int, bool]


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` is matched at each case-insensitive hit of the lowercase ``keywords``.

    The secret is the ``secret`` capture group if there is one, otherwise the whole match. A match must pass
    ``accepts``. ``checksum`` returns True if the secret's checksum is valid, False if invalid and None if absent.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = lambda match: True
    checksum: Callable[[str], bool | None] = lambda secret: None


def _has_token_header(match: re.Match) -> bool:
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(match[0].partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


# A bare hex key has no fixed prefix. This sentinel keyword matches the start of any run of 16 or more hex digits.
HEX_RUN_KEYWORD = "<hex run>"
_HEX_RUN_MASK = b"\1" * 16
_IS_HEX = bytes(byte in b"0123456789abcdef" for byte in range(256))
_BLOCK_BODY = r"(?:[^-]|-(?!----))++"

GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        accepts=lambda match: len(match[1]) >= 12,
    ),
    Rule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", accepts=lambda match: len(match[0]) >= 18
    ),
    Rule("hex", (HEX_RUN_KEYWORD,), r"[0-9a-f]+"),
)

# Rules for the published formats of widely used services and key files.
FORMAT_RULES = (
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36,251}\b",
        checksum=checksums.crc32_base62,
    ),
    Rule(
        "npm_token",
        ("npm_",),
        r"\bnpm_[A-Za-z0-9]{36}\b",
        checksum=checksums.crc32_base62,
    ),
    Rule(
        "grafana_token",
        ("glsa_",),
        r"\bglsa_[A-Za-z0-9]{32}_[0-9a-f]{8}\b",
        checksum=checksums.crc32_hex,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        r"\b[txyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksum=checksums.base58check,
    ),
    Rule(
        "age_key",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        checksum=checksums.bech32,
    ),
    Rule(
        "nostr_key",
        ("nsec1",),
        r"\bnsec1[02-9ac-hj-np-z]{58}\b",
        checksum=checksums.bech32,
    ),
    Rule(
        "pgp_key",
        ("-----begin",),
        rf"-----BEGIN (PGP PRIVATE KEY BLOCK)-----{_BLOCK_BODY}-----END \1-----",
        checksum=checksums.armor_crc24,
    ),
    Rule(
        "private_key",
        ("-----begin",),
        rf"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----{_BLOCK_BODY}-----END \1-----",
    ),
    Rule(
        "web_token",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}",
        accepts=_has_token_header,
    ),
    Rule("github_pat", ("github_pat_",), r"\bgithub_pat_\w{82}\b"),
    Rule("gitlab_token", ("glpat-",), r"\bglpat-[\w-]{20,}"),
    Rule("google_key", ("aiza",), r"\bAIza[\w-]{35}(?![\w-])"),
    Rule("pypi_token", ("pypi-agei",), r"\bpypi-AgEI[\w-]{50,}"),
    Rule("sendgrid_key", ("sg.",), r"\bSG\.[\w-]{22}\.[\w-]{43}(?![\w-])"),
    Rule(
        "slack_token",
        ("xoxa-", "xoxb-", "xoxp-"),
        r"\bxox[abp]-[0-9]{8,14}-[A-Za-z0-9-]{20,}",
    ),
    Rule("stripe_key", ("sk_live_", "rk_live_"), r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule(
        "url_password",
        ("://",),
        r"://[\w.%+-]{1,64}:(?P<secret>[^\s/@$<{]{6,128})@[\w\[]",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return each text's secrets: ``kind``, ``start`` and ``end`` in code points, and a checksum ``verified`` flag.

    Results are sorted by start, then by rule order. Each rule's matches are leftmost and non-overlapping, and a
    rejected match is not rescanned for partial matches. Null or empty text yields an empty array.
    """
    scanner = SecretScanner(rules)
    return_type = "array<struct<kind string, start int, end int, verified boolean>>"
    return map_texts(
        text,
        lambda texts: [scanner.scan(decode_utf8(data)) for data in texts],
        return_type,
    )


def redact_secrets(
    docs: DataFrame, replacement: str = "[SECRET]", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace the secrets that :func:`find_secrets` detects in ``text``, preserving all rows and columns.

    Overlapping secrets get a single replacement. Texts without secrets, including nulls, are left unchanged.
    """
    scanner = SecretScanner(rules)

    def redact(text: str) -> bytes | None:
        secret_spans = [(start, end) for _, start, end, _ in scanner.scan(text)]
        return (
            encode_utf8(spans.replaced(text, secret_spans, replacement))
            if secret_spans
            else None
        )

    redacted = map_texts(
        "text", lambda texts: [redact(decode_utf8(data)) for data in texts], "binary"
    )
    return docs.withColumn("text", F.coalesce(redacted.cast("string"), "text"))


class SecretScanner:
    """A compiled set of secret detection rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._hex_rules = [
            rule_idx
            for rule_idx, rule in enumerate(rules)
            if HEX_RUN_KEYWORD in rule.keywords
        ]
        self._automaton = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords} - {
            HEX_RUN_KEYWORD
        }:
            rule_indices = [
                rule_idx
                for rule_idx, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self._automaton.add_word(keyword, (len(keyword) - 1, rule_indices))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Secret]:
        """Return the secrets found in a single text."""
        findings = []
        resume_at = [0] * len(self._rules)
        for start, rule_idx in sorted(self._keyword_hits(text)):
            rule, pattern = self._rules[rule_idx]
            if start >= resume_at[rule_idx] and (match := pattern.match(text, start)):
                resume_at[rule_idx] = match.end()
                group = pattern.groupindex.get("secret", 0)
                if (
                    rule.accepts(match)
                    and (verified := rule.checksum(match[group])) is not False
                ):
                    findings.append(
                        (
                            match.start(group),
                            rule_idx,
                            (rule.kind, *match.span(group), bool(verified)),
                        )
                    )
        return [secret for _, _, secret in sorted(findings)]

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each keyword hit and each rule that uses the keyword."""
        # Encode one byte per code point so that offsets are preserved and only A-Z are lowercased.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._automaton):
            for last_pos, (start_delta, rule_indices) in self._automaton.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_pos - start_delta, rule_idx) for rule_idx in rule_indices
                )
        hex_mask = b"\0" + ascii_bytes.translate(_IS_HEX)
        start = -1
        while (start := hex_mask.find(b"\0" + _HEX_RUN_MASK, start + 1)) >= 0:
            yield from ((start, rule_idx) for rule_idx in self._hex_rules)
