"""Candidate generation for a set similarity join across components, without an all-pairs comparison.

Three exact filters are applied. The prefix and positional filters require similar sets to share one of their rarest
elements, with enough elements after it in both sets (Xiao, Wang, Lin and Yu, WWW 2008). The bitmap filter relies
on the Hamming distance between parity bitmaps being at most the size of the sets' symmetric difference
(Sandes, Teodoro and Melo, Information Systems 2020).
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeline.llm.corpus import settle
from sondeline.primitives.joins import salted_join

_PARITY_WORDS = 16
# Approximate number of sets per block when a posting list is split for comparison.
_BLOCK_SETS = 128


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Return a 1,024-bit bitmap as 64-bit words, with a bit set for each bucket holding an odd number of hashes."""
    num_bits = 64 * _PARITY_WORDS
    return np.packbits(
        np.bincount((hashes % num_bits).astype(np.intp), minlength=num_bits) & 1
    ).view(np.int64)


def find_candidate_pairs(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate node pairs (``a``, ``b``), including every cross-component pair meeting the Jaccard threshold.

    ``shingle_sets`` needs ``node``, ``component``, ``shingles`` and their ``parity`` bitmap, and is read several times.
    """
    postings = _build_posting_lists(
        _build_prefixes(shingle_sets, threshold), threshold
    ).join(shingle_sets.select("node", "parity"), "node")
    num_blocks = F.ceil(F.col("count") / _BLOCK_SETS)
    entry = F.struct("node", "component", "in_main", "size", "rest", "parity")
    postings = settle(
        postings.select("shingle", num_blocks.alias("blocks"), entry.alias("entry"))
    )
    # Members of a posting list's largest component are never compared with each other, regardless of its size.
    probes = postings.filter(~F.col("entry.in_main")).select(
        "shingle",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("entry").alias("a"),
    )
    targets = postings.select(
        "shingle",
        F.pmod(F.xxhash64("entry.node"), "blocks").alias("block"),
        F.col("entry").alias("b"),
    )
    total_size = F.col("a.size") + F.col("b.size")
    hamming_distance = sum(
        F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    return (
        probes.join(targets.hint("merge"), ["shingle", "block"])
        .filter(F.col("b.in_main") | (F.col("a.component") < F.col("b.component")))
        .filter(
            meets_jaccard_threshold(F.least("a.rest", "b.rest"), total_size, threshold)
        )
        .filter(
            meets_jaccard_threshold(
                F.shiftright(total_size - hamming_distance, 1), total_size, threshold
            )
        )
        .select(
            F.least("a.node", "b.node").alias("a"),
            F.greatest("a.node", "b.node").alias("b"),
        )
        .distinct()
    )


def meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given two sets' overlap and the sum of their sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= total_size.cast("long") * numerator
    )


def _build_prefixes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest it shares with a similar set in another component.

    ``rest`` counts the shingle and the set's more frequent shingles, giving an upper bound on the overlap. Shingles
    found in only one component cannot contribute to that overlap, which prunes most sets entirely.
    """
    sets_with_size = shingle_sets.select(
        "node", "component", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = sets_with_size.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = settle(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("count"),
            (F.min("component") < F.max("component")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return settle(
        salted_join(postings, shared_shingles, ["shingle"], counts=shared_shingles)
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(
            meets_jaccard_threshold(
                F.col("rest"), F.col("size") + F.col("rest"), threshold
            )
        )
        .drop("count")
    )


def _build_posting_lists(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix entries that could match a set in another component.

    ``count`` is the length of the entry's posting list, and ``in_main`` marks entries in the list's largest component.
    """
    posting_stats = settle(
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.sum("members").alias("count"),
            F.min("size").alias("smallest"),
            F.max(F.struct("members", "component")).alias("main"),
        )
        .filter(F.col("count") > F.col("main.members"))
    )
    return (
        salted_join(prefixes, posting_stats, ["shingle"], counts=posting_stats)
        .filter(
            meets_jaccard_threshold(
                F.col("rest"), F.col("size") + F.col("smallest"), threshold
            )
        )
        .withColumn("in_main", F.col("component") == F.col("main.component"))
    )
