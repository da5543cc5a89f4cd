"""Detect license statements using an ordered list of signature rules.

The rules are regular expressions over a text's words, defined in ``license_signatures.txt``. A rule only runs on
texts that contain all of its keywords; this prefilter takes one hash lookup per word. When detections overlap,
one that is contained in another is suppressed. Otherwise, the one with the higher priority is kept.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import Column

from sondeline.llm.arrays import offsets
from sondeline.llm.tasks import map_texts
from sondeline.llm.words import ALPHANUMERIC, Words

# Confidence, in percent, that a signature of each tier identifies a text's license terms.
PRIORITIES = {
    "denial": 100,
    "wording": 95,
    "version": 85,
    "name": 70,
    "mention": 50,
    "hint": 30,
}

_PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(?:version |ver |v ?)?",
    "<gpl>": "general public licen[sc]e(?: [al]?gpl)?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<later>": "(?: 0)?(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "<cc>": "creative commons attribution",
    "<under>": "(?:licensed|licenced|released|distributed|available|published) under(?: the| an?)?",
    "<spdx>": "spdx license identifier",
}
_SEPARATORS_AS_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Signature:
    """A detection rule whose ``pattern`` matches whole lowercase words separated by single spaces.

    Every match must contain all ``keywords``. A signature with no ``label`` only suppresses detections inside it.
    """

    label: str | None
    tier: str
    keywords: tuple[str, ...]
    pattern: str


def standard_signatures() -> list[Signature]:
    """Load the built-in signatures in file order."""
    content = (
        resources.files(__package__)
        .joinpath("license_signatures.txt")
        .read_text(encoding="utf-8")
    )
    rows = (
        map(str.strip, line.split(";"))
        for line in content.splitlines()
        if line and not line.startswith("#")
    )
    return [
        Signature(label or None, tier, tuple(keywords.split()), _expand_macros(pattern))
        for label, tier, keywords, pattern in rows
    ]


def detect_licenses(
    text: Column | str, signatures: Sequence[Signature] | None = None
) -> Column:
    """Return a struct column with the text's total ``n_words`` and its ``detections``, ordered by position.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each detection has
    its signature's ``label``, ``tier`` and ``priority``, a zero-based ``first_word`` and exclusive ``end_word``, and
    a flag for whether another detection ``suppressed`` it. Ties go to the earlier signature. Null texts have no words.
    """
    detector = LicenseDetector(
        standard_signatures() if signatures is None else signatures
    )
    detection_schema = "label string, tier string, priority int, first_word long, end_word long, suppressed boolean"
    return map_texts(
        text,
        detector.scan,
        f"n_words long, detections array<struct<{detection_schema}>>",
    )


class LicenseDetector:
    """Signature matcher that uses a keyword index as a prefilter. Patterns are compiled lazily."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = list(signatures)
        self._keywords = sorted(
            {keyword for signature in signatures for keyword in signature.keywords}
        )
        words = Words.split(
            [keyword.encode() for keyword in self._keywords], ALPHANUMERIC
        )
        if (words.counts != 1).any() or not all(
            signature.keywords for signature in signatures
        ):
            raise ValueError(
                "every signature needs keywords, and each must be one word"
            )
        self._keyword_hashes = pd.Index(words.hashes())
        self._gated_by = defaultdict(list)
        for signature_id, signature in enumerate(signatures):
            self._gated_by[signature.keywords[0]].append(signature_id)

    def scan(self, texts: Sequence[bytes]) -> list[tuple[int, list[tuple]]]:
        """Return the word count and detections for each text."""
        words = Words.split(texts, ALPHANUMERIC)
        keyword_ids = self._keyword_hashes.get_indexer(words.hashes())
        hits = np.flatnonzero(keyword_ids >= 0)
        keywords_by_text = [set() for _ in texts]
        for text_idx, keyword_id in zip(
            words.text_of(hits).tolist(), keyword_ids[hits].tolist()
        ):
            keywords_by_text[text_idx].add(self._keywords[keyword_id])
        return list(
            zip(words.counts.tolist(), map(self._detect, texts, keywords_by_text))
        )

    def _detect(self, text: bytes, keywords: set[str]) -> list[tuple]:
        candidate_ids = (
            i for keyword in keywords for i in self._gated_by.get(keyword, ())
        )
        signature_ids = [
            i
            for i in candidate_ids
            if keywords.issuperset(self._signatures[i].keywords)
        ]
        if not signature_ids:
            return []
        matches = sorted(
            self._matches(text, signature_ids),
            key=lambda m: (m.first, -m.end, m.precedence),
        )
        selected = _resolve_overlaps(matches)
        matches_with_rules = ((m, self._signatures[m.number]) for m in matches)
        return [
            (rule.label, rule.tier, m.priority, m.first, m.end, m not in selected)
            for m, rule in matches_with_rules
        ]

    def _matches(self, text: bytes, signature_ids: list[int]) -> Iterator["_Match"]:
        words = text.lower().translate(_SEPARATORS_AS_SPACES).split()
        # A space before every word restricts matches to whole words and gives each regex a literal prefix.
        normalized = b" ".join([b"", *words, b""])
        space_offsets = offsets(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        for signature_id in signature_ids:
            signature = self._signatures[signature_id]
            for match in re.finditer(
                f" (?:{signature.pattern})(?= )".encode(), normalized
            ):
                yield _Match(
                    *np.searchsorted(space_offsets, match.span()).tolist(),
                    PRIORITIES[signature.tier],
                    signature_id,
                )


@dataclass(frozen=True)
class _Match:
    first: int
    end: int
    priority: int
    number: int

    @property
    def precedence(self) -> tuple[int, int, int]:
        return -self.priority, self.number, self.first


def _expand_macros(pattern: str) -> str:
    return re.sub("<[a-z]+>", lambda match: _PATTERN_MACROS[match[0]], pattern)


def _resolve_overlaps(matches: list[_Match]) -> set[_Match]:
    """Return the unsuppressed matches. The input must be sorted by start, then longest first, then by precedence."""
    outermost, max_end = [], 0
    for match in matches:
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    selected, covered = set(), bytearray(max_end)
    for match in sorted(outermost, key=lambda m: m.precedence):
        if covered.find(1, match.first, match.end) < 0:
            covered[match.first : match.end] = b"\1" * (match.end - match.first)
            selected.add(match)
    return selected
