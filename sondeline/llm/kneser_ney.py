"""Two interpolated Kneser-Ney bigram models, one per class, stored as DataFrames that scale with the corpus.

For each class c, with discount D (Chen and Goodman, 1998):

    P_c(w | h) = (n_c(h, w) - D_c(h, w) + spare_c(h) * backoff_c(w)) / total_c(h)
               = weight_c(h) * backoff_c(w) * lift_c(h, w)

The backoff distribution is based on continuation counts: the number of distinct words that precede w. A history's
leftover mass (``spare``) is the mass discounted from its bigrams, plus the full counts of those seen once or twice.

Rare n-gram counts are pooled across classes (:mod:`sondeline.llm.shared_counts`): a bigram's class proportions are
smoothed toward those of its words, a word's toward its stem's, and a stem's toward the corpus's. Such a bigram has
the same lift in both classes, so a text's log-likelihood ratio is a sum over its words and only a few of its bigrams.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.llm.bloom import BloomFilter
from sondeline.llm.corpus import settle
from sondeline.llm.shared_counts import odds_to_shares, estimate_smoothed_odds
from sondeline.llm.tasks import map_texts
from sondeline.llm.term_weights import TermWeights
from sondeline.llm.words import ALPHANUMERIC, Words
from sondeline.primitives.joins import salted_join

CLASSES = ("ordinary", "marked")
# Word id reserved for the start and end of a text.
BOUNDARY_ID = 0
DISCOUNT = 0.75

# A word id is a hash of the stem (the word's first few bytes) followed by a hash of the whole word.
_STEM_BYTES, _STEM_BITS, _WORD_BITS = 4, 16, 15
_MIN_BIGRAM_COUNT = 3
# The prior assumes that one word in this many discriminates between the classes. Bigrams that are more
# informative than their two words are far rarer.
_UNIGRAM_INVERSE_PRIOR = 200
_BIGRAM_INVERSE_PRIOR = _UNIGRAM_INVERSE_PRIOR**2

_USES, _CONTEXTS, _BACKOFFS, _SPARES, _DISCOUNTED, _WEIGHTS, _LIFTS = (
    [f"{name}_{stat}" for name in CLASSES]
    for stat in ("uses", "contexts", "backoff", "spare", "discounted", "weight", "lift")
)


@dataclass(frozen=True)
class ClassModels:
    """Per-class model parameters: backoff probabilities and weights in ``words``, and lifts in ``bigrams``.

    Out-of-vocabulary (OOV) words count as one word, with backoffs ``unknown``. Other missing factors default to 1.
    """

    words: DataFrame
    bigrams: DataFrame
    unknown: tuple[float, float]
    ratio_terms: TermWeights

    def log_ratios(self, docs: DataFrame, tag: Column) -> DataFrame:
        """Return each row's ``tag`` and ``ratio``, the marked minus the ordinary log-likelihood per word.

        The ratio is null for texts with no words.
        """
        ordinary_oov, marked_oov = self.unknown
        ratio = F.try_divide("total", F.col("terms") / 2) + math.log(
            marked_oov / ordinary_oov
        )
        return self.ratio_terms.sums(docs, tag, _extract_term_keys).select(
            "tag", ratio.alias("ratio")
        )


def fit_class_models(labelled_df: DataFrame, broadcast_terms: int) -> ClassModels:
    """Fit both models on every word in ``text``, using the boolean ``marked`` column as the class label."""
    counts = settle(_count(labelled_df))
    pooled = (_sum_pair(_USES) - DISCOUNT).alias("pooled")
    frequent_bigrams = counts.filter(F.col("history").isNotNull()).select(
        "history", "word", *_USES, pooled
    )
    frequent_bigrams = settle(_with_context_counts(frequent_bigrams, labelled_df))
    words, oov_backoffs = _compute_backoffs(counts, frequent_bigrams)
    bigrams = settle(_compute_bigram_lifts(frequent_bigrams, words))
    discounted_totals = bigrams.groupBy(F.col("history").alias("word")).agg(
        *_alias_columns(_DISCOUNTED, map(F.sum, _DISCOUNTED))
    )
    weights = (
        F.col(leftover) / (F.col(leftover) + F.zeroifnull(discounted))
        for leftover, discounted in zip(_SPARES, _DISCOUNTED)
    )
    words = words.join(discounted_totals.hint("merge"), "word", "left")
    words = words.select("word", "uses", *_BACKOFFS, *_alias_columns(_WEIGHTS, weights))
    return ClassModels(
        words,
        bigrams,
        oov_backoffs,
        TermWeights(
            _compute_log_ratio_weights(words, bigrams, oov_backoffs), broadcast_terms
        ),
    )


def word_numbers(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return an array of word ids for each text."""
    words = Words.split(texts, ALPHANUMERIC)
    word_ids = _compute_word_ids(words).astype(np.int32)
    return [word_ids[start:end] for start, end in pairwise(words.bounds.tolist())]


def _count(labelled_df: DataFrame) -> DataFrame:
    """Count occurrences and distinct bigrams per class, grouped by ``word`` and ``history``.

    A word's rare bigrams are aggregated under a null history.
    """
    encoded_df = labelled_df.select(
        "marked", map_texts("text", word_numbers, "array<int>").alias("word")
    )
    history = F.slice(F.concat(F.lit([BOUNDARY_ID]), "word"), 1, F.size("word")).alias(
        "history"
    )
    tokens = encoded_df.select("marked", F.inline(F.arrays_zip("word", history)))
    # This shuffles almost one row per token, so pack both ids into one key to reduce the shuffle size.
    bigrams = tokens.groupBy(_key(F.col("history"), F.col("word"))).agg(
        *_count_rows_per_class(_USES)
    )
    bigrams = bigrams.withColumns(
        {"history": F.shiftright("key", 32), "word": F.col("key") % (1 << 32)}
    )
    is_frequent = (_sum_pair(_USES) >= _MIN_BIGRAM_COUNT) & (
        F.col("history") != BOUNDARY_ID
    )
    return bigrams.groupBy(
        "word", F.when(is_frequent, F.col("history")).alias("history")
    ).agg(
        *_alias_columns(_USES, map(F.sum, _USES)),
        *_alias_columns(_CONTEXTS, (F.count_if(F.col(name) > 0) for name in _USES)),
    )


def _with_context_counts(bigrams: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add each bigram's exact per-class count of distinct preceding words, including the text boundary.

    This takes a second pass over the texts. A Bloom filter drops most occurrences of other bigrams before the
    shuffle, and the join removes the false positives.
    """
    bigrams = bigrams.select("*", _key(F.col("history"), F.col("word")))
    bloom_filter = BloomFilter.of(bigrams, bigrams.count())

    def extract_occurrences(texts: Sequence[bytes]) -> pa.Array:
        words = Words.split(texts, ALPHANUMERIC)
        word_ids = _compute_word_ids(words)
        histories = _get_previous_ids(word_ids, words)
        keys = histories << 32 | word_ids
        contexts = _get_previous_ids(histories, words)
        candidates = np.flatnonzero(bloom_filter.may_hold(keys))
        occurrences = pa.StructArray.from_arrays(
            [keys[candidates], contexts[candidates].astype(np.int32)],
            ["key", "context"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(candidates, words.bounds).astype(np.int32), occurrences
        )

    occurrences = labelled_df.select(
        "marked",
        F.inline(
            map_texts(
                "text", extract_occurrences, "array<struct<key: long, context: int>>"
            )
        ),
    )
    context_counts = (
        occurrences.distinct().groupBy("key").agg(*_count_rows_per_class(_CONTEXTS))
    )
    return bigrams.join(context_counts.hint("merge"), "key").drop("key")


def _compute_backoffs(
    counts: DataFrame, bigrams: DataFrame
) -> tuple[DataFrame, tuple[float, float]]:
    """Return per-word statistics and the OOV backoff probabilities.

    The statistics include each word's backoffs, its leftover masses and the number of bigrams it starts and ends.
    """
    word_stats = counts.groupBy("word").agg(
        *_alias_columns(_USES + _CONTEXTS, map(F.sum, _USES + _CONTEXTS)),
        F.count("history").alias("ends"),
    )
    history_stats = bigrams.groupBy(F.col("history").alias("word")).agg(
        F.sum("pooled").alias("pooled"), F.count("*").alias("starts")
    )
    words = settle(word_stats.join(history_stats.hint("merge"), "word", "left"))
    n_ordinary, n_marked, vocab_size = words.agg(
        *(F.zeroifnull(F.sum(name)) for name in _USES), F.count("*")
    ).first()
    corpus_odds = F.lit((n_marked + 1) / (n_ordinary + 1))
    words = settle(
        _with_odds(words, corpus_odds).select(
            "word",
            "odds",
            "starts",
            "ends",
            _sum_pair(_USES).alias("uses"),
            (_sum_pair(_USES) - F.zeroifnull("pooled")).alias("spare"),
            (_sum_pair(_CONTEXTS) - DISCOUNT).alias("continuations"),
        )
    )
    shares = odds_to_shares(F.col("odds"))
    word_masses = [F.col("continuations") * share for share in shares]
    oov_masses = [
        (DISCOUNT * vocab_size + 1) * share for share in odds_to_shares(corpus_odds)
    ]
    masses = words.agg(
        *oov_masses,
        *(
            F.zeroifnull(F.sum(mass)) + oov_mass
            for mass, oov_mass in zip(word_masses, oov_masses)
        ),
    ).first()
    backoffs = (mass / total for mass, total in zip(word_masses, masses[2:]))
    leftover_masses = (F.col("spare") * share for share in shares)
    words = words.select(
        "*",
        *_alias_columns(_BACKOFFS, backoffs),
        *_alias_columns(_SPARES, leftover_masses),
    )
    return words, (masses[0] / masses[2], masses[1] / masses[3])


def _with_odds(words: DataFrame, corpus_odds: Column) -> DataFrame:
    """Add each word's smoothed class ``odds``. A stem is counted once per distinct word that starts with it."""
    words = words.withColumn("stem", F.shiftright("word", _WORD_BITS))
    stem_counts = words.groupBy("stem").agg(
        *_alias_columns(
            CLASSES, (F.sum(F.col(name) / _sum_pair(_CONTEXTS)) for name in _CONTEXTS)
        )
    )
    stem_odds = stem_counts.select(
        "stem",
        estimate_smoothed_odds(
            CLASSES, CLASSES, corpus_odds, _UNIGRAM_INVERSE_PRIOR
        ).alias("expected"),
    )
    odds = estimate_smoothed_odds(
        _USES, _CONTEXTS, F.col("expected"), _UNIGRAM_INVERSE_PRIOR
    )
    # Stem hashes are 16 bits, which bounds the size of this broadcast.
    return words.join(F.broadcast(stem_odds), "stem").withColumn("odds", odds)


def _compute_bigram_lifts(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    """Compute each bigram's discounted count and lift per class. Words in many bigrams are salted to avoid skew."""
    for join_key, stat_cols, count_col in (
        ("history", _SPARES, "starts"),
        ("word", _BACKOFFS, "ends"),
    ):
        word_stats = words.withColumnsRenamed({"word": join_key, count_col: "count"})
        bigrams = salted_join(
            bigrams,
            word_stats.select(join_key, *stat_cols),
            [join_key],
            counts=word_stats,
        )
    backoff_masses = [
        F.col(leftover) * F.col(backoff)
        for leftover, backoff in zip(_SPARES, _BACKOFFS)
    ]
    odds = estimate_smoothed_odds(
        _USES, _CONTEXTS, backoff_masses[1] / backoff_masses[0], _BIGRAM_INVERSE_PRIOR
    )
    discounted = [F.col("pooled") * share for share in odds_to_shares(F.col("odds"))]
    lifts = (1 + count / mass for count, mass in zip(discounted, backoff_masses))
    return bigrams.withColumn("odds", odds).select(
        "history",
        "word",
        _sum_pair(_USES).alias("uses"),
        *_alias_columns(_DISCOUNTED, discounted),
        *_alias_columns(_LIFTS, lifts),
    )


def _compute_log_ratio_weights(
    words: DataFrame, bigrams: DataFrame, oov_backoffs: tuple[float, float]
) -> DataFrame:
    """Compute the log-likelihood ratio weight of each term from :func:`_extract_term_keys`, relative to OOV words.

    A word contributes both as a word and as the next word's history. The end-of-text term cancels the latter.
    """
    word = F.col("word")
    history_weight = _log_ratio(_WEIGHTS)
    word_weight = _log_ratio(_BACKOFFS) - math.log(oov_backoffs[1] / oov_backoffs[0])
    unigram_term = F.struct(
        _key(F.lit(BOUNDARY_ID), word),
        (word_weight + history_weight).alias("weight"),
        "uses",
    )
    end_term = F.struct(
        _key(word, F.lit(BOUNDARY_ID)),
        (-history_weight).alias("weight"),
        F.lit(1).cast("long").alias("uses"),
    )
    bigram_terms = bigrams.select(
        _key(F.col("history"), word), _log_ratio(_LIFTS).alias("weight"), "uses"
    )
    return words.select(F.inline(F.array(unigram_term, end_term))).union(bigram_terms)


def _extract_term_keys(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return two keys per word (its unigram and the bigram it starts), along with each text's key offsets."""
    words = Words.split(texts, ALPHANUMERIC)
    word_ids = _compute_word_ids(words)
    next_ids = np.roll(word_ids, -1)
    next_ids[words.bounds[1:][words.counts > 0] - 1] = BOUNDARY_ID
    return (
        np.stack([word_ids, word_ids << 32 | next_ids], axis=1).ravel(),
        2 * words.bounds,
    )


def _compute_word_ids(words: Words) -> np.ndarray:
    stem_hashes = words.prefix_hashes(_STEM_BYTES) >> (64 - _STEM_BITS)
    word_hashes = words.hashes() >> (64 - _WORD_BITS)
    return np.maximum(stem_hashes << _WORD_BITS | word_hashes, 1).view(np.int64)


def _get_previous_ids(word_ids: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous id for each word, or ``BOUNDARY_ID`` for the first word of a text."""
    previous_ids = np.roll(word_ids, 1)
    previous_ids[words.bounds[:-1][words.counts > 0]] = BOUNDARY_ID
    return previous_ids


def _count_rows_per_class(names: Sequence[str]) -> list[Column]:
    return _alias_columns(names, (F.count_if(~F.col("marked")), F.count_if("marked")))


def _key(history: Column, word: Column) -> Column:
    return (F.shiftleft(history.cast("long"), 32) + word).alias("key")


def _alias_columns(names: Iterable[str], columns: Iterable[Column]) -> list[Column]:
    return [column.alias(name) for name, column in zip(names, columns)]


def _sum_pair(pair: Sequence[str]) -> Column:
    return F.col(pair[0]) + F.col(pair[1])


def _log_ratio(pair: Sequence[str]) -> Column:
    return F.log(F.col(pair[1]) / F.col(pair[0]))
