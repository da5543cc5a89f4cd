"""Toxicity scoring with class-conditional Kneser-Ney language models.

The two models from :mod:`sondeline.llm.kneser_ney` are trained on all labelled texts. A text's score increases
with the per-word log-likelihood ratio of the toxic model to the non-toxic model.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline.llm.corpus import row_key, settle
from sondeline.llm.kneser_ney import ClassModels, fit_class_models
from sondeline.primitives.joins import LookupTable

# Bin width of the log-likelihood ratio histogram used for calibration.
_RATIO_STEP = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the logistic calibration that maps their log-likelihood ratio to a probability."""

    models: ClassModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Estimate the probability that each full text is toxic. Texts that are null or have no words score 0.

        Returns one row per input row, even for null or duplicate ids: ``doc_id``, ``score``, and the ``row`` key
        from :func:`~sondeline.llm.corpus.row_key`. The score depends only on the text.
        """
        log_odds = F.col("ratio") * self.slope + self.intercept
        score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0)).alias("score")
        return self.models.log_ratios(docs, row_key()).select(
            "tag.doc_id", score, F.col("tag").alias("row")
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, broadcast_terms: int = 250_000
) -> ToxicityModel:
    """Fit a toxicity model on all documents that have ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The language models are stored as tables with no size limit. Up to ``broadcast_terms`` unigrams and bigrams
    are broadcast and the rest are joined, which does not affect the scores.

    Null labels and null ids are ignored, and an id with conflicting labels is treated as toxic. If either class
    has no example containing words, the classes cannot be separated and every text scores 0.
    """
    grouped_labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = settle(
        grouped_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("marked"))
    )
    labelled = LookupTable(doc_labels, ["doc_id"]).join(docs.select("doc_id", "text"))
    models = fit_class_models(labelled, broadcast_terms)
    ratio = (F.round(F.col("ratio") / _RATIO_STEP) * _RATIO_STEP).alias("ratio")
    # Ratios are bounded by the log of the counts, so the histogram is small enough to collect.
    histogram = (
        models.log_ratios(labelled, F.col("marked"))
        .groupBy(ratio, "tag")
        .count()
        .collect()
    )
    return ToxicityModel(
        models,
        *_fit_calibration(sorted(row for row in histogram if row.ratio is not None)),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    toxic_keys = settle(
        model.score(docs).filter(F.col("score") >= threshold).select("row").distinct()
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("doc"))
    return (
        LookupTable(toxic_keys, ["row"]).join(keyed_docs, "left_anti").select("doc.*")
    )


def _fit_calibration(histogram: list[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve over the log-likelihood ratio.

    The curve crosses 0.5 at the threshold with the fewest errors, and its slope minimizes log loss. Unlike an
    unconstrained fit, this is robust to label noise and to the long tail of highly toxic texts.
    """
    if len({is_toxic for _, is_toxic, _ in histogram}) < 2:
        return 0.0, -np.inf
    ratios, is_toxic, counts = (np.array(column) for column in zip(*histogram))
    signs = np.where(is_toxic, 1, -1)
    bins, bin_indices = np.unique(ratios, return_inverse=True)
    next_bins = np.append(bins[1:], bins[-1] + _RATIO_STEP)
    # Error count, up to a constant, for a threshold just above each bin. Ties are broken by the widest margin.
    errors = np.cumsum(np.bincount(bin_indices, signs * counts))
    best_idx = np.lexsort((bins - next_bins, errors))[0]
    threshold = (bins[best_idx] + next_bins[best_idx]) / 2
    slopes = np.geomspace(1, 1 / _RATIO_STEP, 61)
    slope = min(
        slopes,
        key=lambda candidate: counts
        @ np.logaddexp(0, candidate * signs * (threshold - ratios)),
    )
    return float(slope), float(-slope * threshold)
