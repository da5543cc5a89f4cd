"""Sum the term weights of each text, using a weight table of any size.

The most frequent terms are broadcast to keep hot keys out of the shuffle. The remaining terms are joined, with a
Bloom filter dropping nearly all terms that have no weight before the join.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.llm.bloom import BloomFilter
from sondeline.llm.corpus import settle
from sondeline.llm.tasks import map_texts
from sondeline.primitives.joins import salted_join

# Maps texts to a flat array of term keys and an offsets array (the start of each text's keys, plus the final end).
TermExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]

# Weights are quantized to multiples of this value, so sums are exact and independent of summation order.
_WEIGHT_RESOLUTION = 2.0**-24


class TermWeights:
    """A table of terms with a 64-bit ``key``, a ``weight`` and a positive ``uses`` count.

    Up to ``broadcast_terms`` terms with the highest ``uses`` are broadcast. This affects performance, not results.
    """

    def __init__(self, terms: DataFrame, broadcast_terms: int):
        weight = (
            F.rint(F.col("weight") / _WEIGHT_RESOLUTION) * _WEIGHT_RESOLUTION
        ).alias("weight")
        level = F.floor(F.log2("uses") * 8).alias("level")
        terms = settle(terms.select("key", weight, level).where(F.col("weight") != 0))
        # Levels are log-scale count buckets, so at most a few hundred rows are collected.
        sizes = dict(sorted(terms.groupBy("level").count().collect(), reverse=True))
        rare_levels = (
            level
            for level, total in zip(sizes, accumulate(sizes.values()))
            if total > broadcast_terms
        )
        is_frequent = F.col("level") > next(rare_levels, -1)
        self._frequent = terms.where(is_frequent).drop("level").toArrow()
        self._rare = terms.where(~is_frequent).drop("level")
        self._filter = BloomFilter.of(
            self._rare, sum(sizes.values()) - self.broadcast_count
        )

    @property
    def broadcast_count(self) -> int:
        """The number of terms broadcast to every task."""
        return self._frequent.num_rows

    def sums(
        self, docs: DataFrame, tag: Column, extract_terms: TermExtractor
    ) -> DataFrame:
        """Return each row's ``tag``, the number of ``terms`` in its ``text``, and their ``total`` weight.

        Terms missing from the table have zero weight, and null text is treated as empty.
        """
        partial_sums = docs.select(
            tag.alias("tag"), self._begin(extract_terms).alias("sum")
        ).select("tag", "sum.*")
        partial_sums = settle(
            partial_sums.withColumn("number", F.monotonically_increasing_id())
        )
        pending = partial_sums.select("number", F.explode("pending").alias("key"))
        rare_sums = (
            salted_join(pending, self._rare, ["key"])
            .groupBy("number")
            .agg(F.sum("weight").alias("rest"))
        )
        total = F.col("total") + F.coalesce("rest", F.lit(0.0))
        return partial_sums.join(rare_sums.hint("merge"), "number", "left").select(
            "tag", "terms", total.alias("total")
        )

    def _begin(self, extract_terms: TermExtractor) -> Column:
        """Compute the ``total`` weight of each text's frequent terms, and ``pending`` keys that may be rare terms."""
        frequent_index = pd.Index(self._frequent["key"].to_numpy())
        bloom_filter = self._filter
        # Missing keys get index -1, which selects the appended zero weight.
        weights = np.append(self._frequent["weight"].to_numpy(), 0.0)

        def compute_partial_sums(texts: list[bytes]) -> list[tuple]:
            keys, bounds = extract_terms(texts)
            positions = frequent_index.get_indexer(keys)
            totals = np.diff(np.append(0.0, np.cumsum(weights[positions]))[bounds])
            unmatched = np.flatnonzero(positions < 0)
            pending = unmatched[bloom_filter.may_hold(keys[unmatched])]
            pending_by_text = np.split(
                keys[pending], np.searchsorted(pending, bounds[1:-1])
            )
            return list(zip(np.diff(bounds).tolist(), totals.tolist(), pending_by_text))

        return map_texts(
            "text",
            compute_partial_sums,
            "terms long, total double, pending array<long>",
        )
