"""Near-duplicate document detection using banded min-max hashing, with exact Jaccard verification of every edge.

1. Deduplicate documents with identical shingle sets into one node, so duplicates add no downstream cost.
2. Assign nodes to the same bucket when their signatures match in a band.
3. Compare each bucket member with the bucket's most central node. This resolves a group of near-duplicates
   with about one comparison per member.
4. Apply the exact prefix filter to buckets that still span multiple connected components.

Bucket sizes are never capped, and no bucket is expanded into all of its pairs.
"""

from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeline.llm.corpus import row_key, settle
from sondeline.llm.minmax_hash import (
    compute_band_keys,
    compute_min_bands,
    compute_shingle_sets,
)
from sondeline.llm.prefix_filter import (
    find_candidate_pairs,
    parity_bitmap,
    meets_jaccard_threshold,
)
from sondeline.llm.tasks import map_texts
from sondeline.primitives.components import connected_components
from sondeline.primitives.joins import join_lookup, salted_join


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Group documents into connected components whose edges have a Jaccard similarity of at least ``threshold``.

    Each document is split on whitespace, ASCII-lowercased and represented as a set of ``shingle_words``-word
    shingles, which are compared by 64-bit hash. A pair exactly at the threshold is missed with probability
    ``miss_rate``; more similar pairs are missed far less often.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``kept`` (true for the group's first row) and ``row`` (the key from :func:`~sondeline.llm.corpus.row_key`).

    A text shorter than a shingle counts as one shingle. A text that is null or has no words matches nothing.
    Rows with duplicate ids are compared by their own text, and rows with a null id sort last in their group.
    Rows with the same id and text get identical results.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "need 0 < threshold <= 1, shingle_words >= 1 and 0 < miss_rate < 1"
        )
    sketch = _compute_sketch(shingle_words, compute_min_bands(threshold, miss_rate))
    sketches = settle(
        docs.select(row_key(), sketch.alias("sketch")).select("row", "sketch.*")
    )
    nodes = settle(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("row").alias("row"),
            F.count("*").alias("count"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_connected_components(
        docs, nodes, Fraction(threshold).limit_denominator(1_000_000), shingle_words
    )
    labeled_nodes = settle(_with_component(nodes.drop("buckets"), components))
    first_rows = labeled_nodes.groupBy("component").agg(F.min("row").alias("first"))
    first_row_by_digest = salted_join(labeled_nodes, first_rows, ["component"]).select(
        "digest", "first"
    )
    first_row = F.coalesce("first", "row")
    return salted_join(
        sketches.drop("buckets"), first_row_by_digest, ["digest"], "left"
    ).select(
        "row.doc_id",
        "n_shingles",
        first_row["doc_id"].alias("component_id"),
        (first_row == F.col("row")).alias("kept"),
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the first document of each group from :func:`find_near_duplicate_groups`, with all of its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    kept_keys = (
        find_near_duplicate_groups(docs, threshold, shingle_words)
        .filter("kept")
        .select("row")
        .distinct()
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("doc")).dropDuplicates(
        ["row"]
    )
    return keyed_docs.join(kept_keys, "row").select("doc.*")


def _compute_sketch(shingle_words: int, num_bands: int) -> Column:
    def sketch_batch(texts: list[bytes]) -> list[tuple]:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        return list(
            zip(
                map(len, shingle_sets),
                map(xxhash.xxh3_128_digest, shingle_sets),
                compute_band_keys(shingle_sets, num_bands),
            )
        )

    return map_texts(
        "text", sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_counts = settle(members.groupBy("bucket").count().filter(F.col("count") > 1))
    # Summing bucket sizes favors the original of many edited copies, as it is in the largest bucket of every band.
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = settle(
        salted_join(members, bucket_counts, ["bucket"], counts=bucket_counts).select(
            "bucket", "node", centrality
        )
    )
    assignments = settle(
        _assign_bucket_centers(members, bucket_counts).join(
            nodes.select("node", "row"), "node"
        )
    )
    shingle_sets = settle(_build_shingle_sets(docs, assignments, shingle_words))

    # Each row already lists its centers, so its shingle set is shuffled only for the join with those centers.
    center = F.explode("centers").alias("b")
    center_pairs = shingle_sets.select(F.col("node").alias("a"), center, "shingles")
    edges = _verify_pairs(
        center_pairs,
        assignments.select(center).groupBy("b").count(),
        shingle_sets.filter("is_center"),
        threshold,
    )
    components = settle(connected_components(edges))

    labeled_members = _with_component(members.select("bucket", "node"), components)
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    split_buckets = labeled_members.groupBy("bucket").agg(is_split).filter("is_split")
    unresolved_nodes = (
        salted_join(
            labeled_members, split_buckets, ["bucket"], "left_semi", bucket_counts
        )
        .select("node", "component")
        .distinct()
    )
    extra_edges = _find_cross_component_edges(
        settle(
            join_lookup(
                shingle_sets.select("node", "shingles", "parity"),
                unresolved_nodes,
                ["node"],
            )
        ),
        threshold,
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _assign_bucket_centers(members: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Return each ``node`` with an ``is_center`` flag and its other buckets' ``centers`` (at most one per band)."""
    centers = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("center")
    )
    is_center = F.col("node") == F.col("center")
    return (
        salted_join(members, centers, ["bucket"], counts=bucket_counts)
        .groupBy("node")
        .agg(
            F.max(is_center).alias("is_center"),
            F.collect_set(F.when(~is_center, F.col("center"))).alias("centers"),
        )
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` and ``parity`` for the given nodes only, since shingle sets are larger than their texts."""

    def shingle_batch(texts: list[bytes]) -> list[tuple]:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        return [
            (shingles.view(np.int64), parity_bitmap(shingles))
            for shingles in shingle_sets
        ]

    node_texts = (
        docs.select(row_key(), "text").dropDuplicates(["row"]).join(nodes, "row")
    )
    shingle_set = map_texts(
        "text", shingle_batch, "shingles array<long>, parity array<long>"
    )
    return node_texts.withColumn("set", shingle_set).select(
        *nodes.drop("row").columns, "set.*"
    )


def _find_cross_component_edges(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs of nodes from different components that meet the Jaccard threshold."""
    pairs = settle(find_candidate_pairs(shingle_sets, threshold))
    pairs_with_shingles = salted_join(
        pairs, shingle_sets.select(F.col("node").alias("a"), "shingles"), ["a"]
    )
    return _verify_pairs(
        pairs_with_shingles, pairs.groupBy("b").count(), shingle_sets, threshold
    )


def _verify_pairs(
    pairs: DataFrame,
    pair_counts: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold.

    ``pairs`` has the ``shingles`` of ``a``, and ``shingle_sets`` has those of ``b``. ``pair_counts`` holds
    the number of pairs per ``b``.
    """
    joined = salted_join(
        pairs,
        shingle_sets.select("node", "shingles").toDF("b", "others"),
        ["b"],
        counts=pair_counts,
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_match = meets_jaccard_threshold(
        overlap, F.size("shingles") + F.size("others"), threshold
    )
    return settle(joined.filter(is_match).select("a", "b"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component`` to ``df``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
