"""Detect benchmark contamination in documents with a Wu-Manber search for every benchmark window (word n-gram).

The search tables are sent to the executors, so the corpus is scanned without a shuffle. A benchmark that is too
large for that is split into shards, and the corpus is scanned once per shard.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.llm.arrays import GOLDEN_GAMMA, offsets, concat_ranges
from sondeline.llm.corpus import row_key, settle
from sondeline.llm.tasks import map_texts, to_utf8_bytes
from sondeline.llm.words import ALPHANUMERIC, Words
from sondeline.llm.wu_manber import PatternTable
from sondeline.primitives.joins import LookupTable

# A shard's search tables use about 15 times its text size in memory in each Python worker.
DEFAULT_SHARD_BYTES = 8 << 20
_BYTES_PER_ITEM = 16


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Find the n-gram overlap between each document and the ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    Returns one row per input row: ``doc_id``, ``n_words``, ``hit_words`` (the sorted zero-based positions of the
    words inside any matched window) and ``item_ids`` (the ids of the matched items, as sorted strings).

    Null texts have no words. Benchmark rows with the same id count as one item. Rows with a null id contribute to
    ``hit_words`` but not to ``item_ids``. An empty benchmark produces no matches.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window_words, shard_bytes
    )
    return overlap_df.select("doc.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_overlap` finds no match, with all columns unchanged."""
    return (
        _with_overlap(docs, benchmark, window_words, shard_bytes)
        .filter(F.size("hit_words") == 0)
        .select("doc.*")
    )


class BenchmarkIndex:
    """Search index over the windows of a set of benchmark items."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ):
        self._item_ids = list(item_ids)
        words = Words.split(texts, ALPHANUMERIC)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window_words)
        # Wu-Manber shifts are limited by a table's shortest pattern, so short items get separate tables.
        self._groups = [
            _WindowIndex(words, hashes, np.flatnonzero(lengths == length), length)
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def scan(self, texts: Sequence[bytes]) -> list[tuple[int, np.ndarray, list[str]]]:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.split(texts, ALPHANUMERIC)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        matched_ids = [set() for _ in texts]
        for window_index in self._groups:
            for starts, pattern_ids in window_index.table.search(words, hashes):
                is_hit[starts[:, None] + np.arange(window_index.table.length)] = True
                for text_idx, pattern_id in set(
                    zip(words.text_of(starts).tolist(), pattern_ids.tolist())
                ):
                    matched_ids[text_idx].update(
                        self._item_ids[i] for i in window_index.items_with(pattern_id)
                    )
        return [
            (
                count,
                np.flatnonzero(is_hit[start : start + count]),
                sorted(item_ids - {None}),
            )
            for start, count, item_ids in zip(
                words.bounds.tolist(), words.counts.tolist(), matched_ids
            )
        ]


class _WindowIndex:
    """Inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(
        self, words: Words, hashes: np.ndarray, item_indices: np.ndarray, length: int
    ):
        window_counts = words.counts[item_indices] - length + 1
        starts = concat_ranges(words.bounds[item_indices], window_counts)
        window_hashes = reduce(
            lambda acc, offset: acc * GOLDEN_GAMMA + hashes[starts + offset],
            range(length),
            0,
        )
        _, unique_indices, pattern_ids, pattern_counts = np.unique(
            window_hashes, return_index=True, return_inverse=True, return_counts=True
        )
        self.table = PatternTable(words, hashes, starts[unique_indices], length)
        self._items = np.repeat(item_indices, window_counts)[np.argsort(pattern_ids)]
        self._bounds = offsets(pattern_counts)

    def items_with(self, pattern_id: int) -> list[int]:
        return self._items[
            self._bounds[pattern_id] : self._bounds[pattern_id + 1]
        ].tolist()


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add ``n_words``, ``hit_words`` and ``item_ids``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    first_shard, *other_shards = _split_into_shards(benchmark, shard_bytes)
    # Using a generator (inline) ensures the overlap is computed only once, even if the caller filters on it.
    scanned_df = docs.select(
        F.struct("*").alias("doc"),
        row_key(),
        F.inline(F.array(_scan_shard(first_shard, window_words))),
    )
    if not other_shards:
        return scanned_df
    array_cols = ("hit_words", "item_ids")
    shard_hits = (
        settle(
            docs.select(
                row_key(), F.inline(F.array(_scan_shard(shard, window_words)))
            ).filter(F.size("hit_words") > 0)
        )
        for shard in other_shards
    )
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(f"more_{name}") for name in array_cols
    )
    extra_hits_df = settle(
        reduce(DataFrame.union, shard_hits).groupBy("row").agg(*agg_exprs)
    )
    merged_cols = {
        name: F.coalesce(F.sort_array(F.array_union(name, f"more_{name}")), name)
        for name in array_cols
    }
    return (
        LookupTable(extra_hits_df, ["row"])
        .join(scanned_df, "left")
        .withColumns(merged_cols)
    )


def _split_into_shards(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the distinct items into shards of at most ``shard_bytes``, not counting each shard's largest item."""
    items = settle(
        benchmark.select(
            F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
        ).distinct()
    )
    item_size = (
        F.length("text")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + _BYTES_PER_ITEM
    )
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        max_size = (
            items.groupBy(shard_id)
            .agg((F.sum(item_size) - F.max(item_size)).alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
        if (max_size or 0) <= shard_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = n_shards * max_size // shard_bytes + 1


def _scan_shard(shard: DataFrame, window_words: int) -> Column:
    items = shard.toArrow()
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].to_pylist(), window_words
    )
    return map_texts(
        "text",
        index.scan,
        "n_words long, hit_words array<long>, item_ids array<string>",
    )
