"""PII detection using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. Spark counts the vote
patterns across the corpus, and expectation-maximization uses those counts to estimate each labeler's reliability
per PII kind. The resulting probabilistic labels train a span classifier that also uses word shapes and context
words, so it can classify spans on which the labelers abstain or disagree.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.llm import spans
from sondeline.llm.corpus import settle
from sondeline.llm.pii_kinds import PII_KINDS, PiiKind, extract_words
from sondeline.llm.tasks import decode_utf8, encode_utf8, map_texts
from sondeline.llm.weak_supervision import LabelModel, sigmoid, train_classifier

LABELERS = ("strict_pattern", "validity", "gazetteer", "words_before", "words_after")

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4
_FEATURE_SPACE = 1 << 17


@dataclass(frozen=True)
class Candidate:
    """A candidate span of one PII kind. ``is_certain`` is true when its format alone identifies it as PII."""

    kind: PiiKind
    text: str
    start: int
    end: int
    is_certain: bool

    def evidence(self) -> tuple[list[int], list[int]]:
        """Return the votes of the ``LABELERS`` and the hashed features for the classifier."""
        kind = self.kind
        value = self.text[self.start : self.end]
        before = extract_words(
            self.text[max(0, self.start - _CONTEXT_CHARACTERS) : self.start]
        )[::-1][:_CONTEXT_WORDS]
        after = extract_words(self.text[self.end : self.end + _CONTEXT_CHARACTERS])[
            : _CONTEXT_WORDS // 2
        ]
        labels = (
            kind.strict and bool(re.fullmatch(kind.strict, value)),
            kind.validity(value),
            kind.gazetteer(value),
            *(_vote_by_nearest_cue(kind, words) for words in (before, after)),
        )
        votes = [{True: 1, False: -1, None: 0}[label] for label in labels]
        features = (
            (),
            _word_shape(value),
            len(value).bit_length(),
            extract_words(value)[:1],
            before[:1],
            before[1:2],
            after[:1],
        )
        feature_names = [
            f"{kind.name} {i} {feature}"
            for i, feature in enumerate((*features, *votes))
        ]
        # Also share vote features across kinds, so the model generalizes to kinds missing from the training corpus.
        feature_names += [f"{labeler} {vote}" for labeler, vote in zip(LABELERS, votes)]
        return votes, [
            zlib.crc32(encode_utf8(name)) % _FEATURE_SPACE for name in feature_names
        ]


@dataclass(frozen=True)
class SpanClassifier:
    """A trained span classifier and the per-kind label models that produced its training labels."""

    weights: np.ndarray
    label_models: dict[str, LabelModel]

    def find(self, text: Column | str) -> Column:
        """Find all PII spans in a text: ``kind``, ``start`` and ``end`` in code points, and ``probability``.

        Spans are ordered by kind, then by start. Certain spans, identified by format alone, come first and have
        the kinds email, ip, card and phone; classifier predictions of these kinds are prefixed with ``likely_``.
        Predicted spans never overlap other spans. A null or empty text has no spans.
        """
        return_type = (
            "array<struct<kind string, start int, end int, probability double>>"
        )
        return map_texts(
            text,
            lambda texts: list(map(self._accepted, candidates(texts))),
            return_type,
        )

    def redact(self, text: Column | str, replacement: str = "[PERSONAL]") -> Column:
        """Replace the spans detected by :meth:`find` with ``replacement``. Nulls are preserved."""

        def redact_text(text_candidates: list[Candidate]) -> bytes | None:
            accepted = [
                (start, end) for _, start, end, _ in self._accepted(text_candidates)
            ]
            return (
                encode_utf8(
                    spans.replaced(text_candidates[0].text, accepted, replacement)
                )
                if accepted
                else None
            )

        redacted = map_texts(
            text, lambda texts: list(map(redact_text, candidates(texts))), "binary"
        )
        return F.coalesce(redacted.cast("string"), text)

    def _accepted(
        self, text_candidates: list[Candidate]
    ) -> list[tuple[str, int, int, float]]:
        certain = [
            (span.kind.name, span.start, span.end, 1.0)
            for span in text_candidates
            if span.is_certain
        ]
        uncertain = [span for span in text_candidates if not span.is_certain]
        if not uncertain:
            return certain
        probabilities = sigmoid(
            self.weights[[span.evidence()[1] for span in uncertain]].sum(
                axis=1, dtype=float
            )
        )
        reserved_mask = bytearray(len(uncertain[0].text))
        predictions = {}
        for i in np.argsort(-probabilities, kind="stable"):
            span = uncertain[i]
            if probabilities[i] > 0.5 and _try_reserve_span(
                reserved_mask, span.start, span.end
            ):
                kind_name = (
                    f"likely_{span.kind.name}" if span.kind.certain else span.kind.name
                )
                predictions[i] = (kind_name, span.start, span.end, probabilities[i])
        return certain + [predictions[i] for i in sorted(predictions)]


def fit_span_classifier(docs: DataFrame, spans_per_kind: int = 5_000) -> SpanClassifier:
    """Fit label models on all candidates in ``text``, then train the classifier on their probabilistic labels.

    Training uses at most ``spans_per_kind`` uncertain spans of each kind, sampled by hash. If the corpus is empty
    or has no uncertain spans, the classifier detects only the spans that are certain by format.
    """

    def featurize_batch(texts: list[bytes]) -> list[list[tuple]]:
        return [
            [
                (span.kind.name, span.is_certain, *span.evidence())
                for span in text_candidates
            ]
            for text_candidates in candidates(texts)
        ]

    return_type = "array<struct<kind string, is_certain boolean, votes array<tinyint>, features array<int>>>"
    span_votes = settle(
        docs.select(F.inline(map_texts("text", featurize_batch, return_type)))
    )
    # Safe to collect: at most 2 * 3 ** len(LABELERS) rows per kind, regardless of corpus size.
    vote_counts = sorted(
        span_votes.groupBy("kind", "votes", "is_certain").count().collect()
    )
    label_models, uncertain_counts = {}, {}
    for kind, rows in groupby(vote_counts, itemgetter(0)):
        _, votes, is_certain, counts = map(np.array, zip(*rows))
        label_models[kind] = LabelModel.fit(votes, counts, is_certain)
        uncertain_counts[kind] = int(counts[~is_certain].sum())

    examples = [
        row
        for kind, count in uncertain_counts.items()
        if count
        for row in _sample_uncertain_spans(span_votes, kind, count, spans_per_kind)
    ]
    if not examples:
        return SpanClassifier(np.zeros(_FEATURE_SPACE, np.float32), label_models)
    targets = np.array(
        [label_models[row.kind].posterior(np.array(row.votes)) for row in examples]
    )
    weights = train_classifier(
        np.array([row.features for row in examples]), targets, _FEATURE_SPACE
    )
    return SpanClassifier(weights, label_models)


def candidates(texts: Sequence[bytes]) -> list[list[Candidate]]:
    """Return each text's candidates: the certain spans first, then the uncertain spans that do not overlap them."""
    text_array = pa.array(
        [text.decode(errors="replace") for text in texts], pa.large_string()
    )
    prefilter_masks = [
        pc.match_substring_regex(text_array, kind.gate).to_pylist()
        for kind in PII_KINDS
    ]
    return [
        (
            list(
                _find_candidates(
                    decode_utf8(text),
                    [kind for kind, matched in zip(PII_KINDS, kind_matches) if matched],
                )
            )
            if any(kind_matches)
            else []
        )
        for text, *kind_matches in zip(texts, *prefilter_masks)
    ]


def _find_candidates(text: str, kinds: list[PiiKind]) -> Iterator[Candidate]:
    certain_mask = bytearray(len(text))
    for kind in kinds:
        for start, end in kind.certain(text) if kind.certain else ():
            certain_mask[start:end] = b"\1" * (end - start)
            yield Candidate(kind, text, start, end, True)
    for kind in kinds:
        for match in re.finditer(kind.doubtful, text):
            if certain_mask.find(1, *match.span()) < 0:
                yield Candidate(kind, text, *match.span(), False)


def _sample_uncertain_spans(
    span_votes: DataFrame, kind: str, total_count: int, sample_size: int
) -> list:
    """Collect a kind's distinct uncertain spans with the lowest hashes. Filtering first keeps the shuffle small."""
    sample_key = F.xxhash64("features") / 2.0**64 + 0.5
    sampled = span_votes.filter(
        (F.col("kind") == kind)
        & ~F.col("is_certain")
        & (sample_key <= 2 * sample_size / total_count)
    )
    return sampled.distinct().orderBy(sample_key).limit(sample_size).collect()


def _vote_by_nearest_cue(kind: PiiKind, words: list[str]) -> bool | None:
    return next(
        (
            word in kind.cues
            for word in words
            if word in kind.cues or word in kind.counter_cues
        ),
        None,
    )


def _word_shape(value: str) -> str:
    """Replace each run of letters with ``a`` and each digit with ``9``."""
    return re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", value))


def _try_reserve_span(reserved_mask: bytearray, start: int, end: int) -> bool:
    """Reserve the span unless it overlaps an already reserved one, and return whether it succeeded."""
    is_free = reserved_mask.find(1, start, end) < 0
    if is_free:
        reserved_mask[start:end] = b"\1" * (end - start)
    return is_free
