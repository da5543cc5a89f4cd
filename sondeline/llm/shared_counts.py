"""Split an n-gram's count between two classes, shrinking toward the prior unless their usage clearly differs.

Two independently fitted language models would differ by chance on every rare word, and that noise would outweigh
the few informative words. Each class therefore keeps its own count of an n-gram only to the extent that distinct
contexts support it, and otherwise gets its expected share of the pooled count. Duplicate texts add no new
contexts, and so no evidence.

Odds refer to the positive (``marked``) class. Arrays of pairs are ordered (negative class, positive class).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Topics and languages are never perfectly balanced, so odds within this factor of the prior are not evidence.
_TOLERATED_ODDS = 3.0


def estimate_smoothed_odds(
    count_cols: Sequence[str],
    context_cols: Sequence[str],
    prior_odds: Column,
    null_odds: int,
) -> Column:
    """Estimate the odds for splitting a count, from per-class occurrence counts and distinct context counts.

    A priori, about one n-gram in ``null_odds`` is assumed to deviate from ``prior_odds``.
    """

    @F.arrow_udf("double")
    def compute_odds(*columns: pa.Array) -> pa.Array:
        values = np.stack([column.to_numpy() for column in columns], axis=1)
        return pa.array(
            _pairs_to_odds(
                _estimate_shares(
                    values[:, :2],
                    values[:, 2:4],
                    _odds_to_pairs(values[:, 4]),
                    null_odds,
                )
            )
        )

    return compute_odds(*count_cols, *context_cols, prior_odds)


def odds_to_shares(odds: Column) -> tuple[Column, Column]:
    """Convert odds to the shares of the negative and positive classes."""
    return 1 / (1 + odds), odds / (1 + odds)


def _estimate_shares(
    counts: np.ndarray, context_counts: np.ndarray, prior: np.ndarray, null_odds: int
) -> np.ndarray:
    """Interpolate between each class's observed share and its prior share.

    The weight is the posterior probability of a deviation, or zero unless the evidence favors one. Both kinds of
    count must show it, since duplicates skew occurrence counts and context counts saturate for frequent n-grams.
    """
    trials = context_counts.sum(axis=1)
    evidence = np.minimum(
        *(_log_bayes_factor(split, prior, trials) for split in (context_counts, counts))
    )
    posterior = ((evidence > 0) / (1 + null_odds * np.exp(-evidence)))[:, None]
    return posterior * _normalize_rows(counts + prior) + (1 - posterior) * prior


def _log_bayes_factor(
    split: np.ndarray, prior: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Return the BIC approximation of the log Bayes factor for the observed split of trials against the prior."""
    observed = _normalize_rows(split + 1e-9)
    clipped = _odds_to_pairs(
        np.clip(
            _pairs_to_odds(observed),
            _pairs_to_odds(prior) / _TOLERATED_ODDS,
            _pairs_to_odds(prior) * _TOLERATED_ODDS,
        )
    )
    return (
        trials * (observed * np.log(observed / clipped)).sum(axis=1)
        - np.log1p(trials) / 2
    )


def _normalize_rows(pairs: np.ndarray) -> np.ndarray:
    return pairs / pairs.sum(axis=1, keepdims=True)


def _pairs_to_odds(pairs: np.ndarray) -> np.ndarray:
    return pairs[:, 1] / pairs[:, 0]


def _odds_to_pairs(odds: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.stack([np.ones_like(odds), odds], axis=1))
