"""Corpus-wide exact substring deduplication using longest previous factor (LPF) arrays.

A global suffix array would shuffle every byte position. Instead, windows are partitioned by anchor (see
:mod:`sondeline.llm.anchors`). Equal windows have equal anchors, so a suffix array over one anchor's segments
gives exactly the same result for its windows as the global one.

* An anchor that occurs once has no repeats, so for most of the corpus only the anchor hash is shuffled.
* Identical segments are deduplicated before any bytes are shuffled. The first occurrence represents all of them
  in the suffix array and is the previous factor of the others.
* A skewed anchor with too many distinct segments for one task (e.g. a footer on a third of all pages) is split by
  re-segmenting with longer anchors. The longest anchor is the window itself, which needs no further splitting.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline.llm import anchors, spans, suffix_array
from sondeline.llm.arrays import offsets, concat_ranges
from sondeline.llm.corpus import row_key, settle
from sondeline.llm.tasks import batch_by_size, map_rows, to_utf8_bytes
from sondeline.primitives.joins import salted_join
from sondeline.session import get_shuffle_partitions

MAX_MIN_BYTES = 100_000
# Small buckets are batched into one suffix array of about this size.
_ARRAY_BYTES = 1 << 17
# An anchor with more than twice the average segments per task is also split, unless it has at most this many.
_SMALL_BUCKET = 200


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    max_bucket_size: int = 2_048,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs at an earlier position.

    Positions are ordered by document id, then by offset, and occurrences may overlap. If ``keep_first`` is false,
    the first occurrence is removed too. Matches are computed on the original input and never cross documents.
    An anchor with more than ``max_bucket_size`` segments is split, which does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the merged ``removed`` spans (``start``, ``end``, in UTF-8
    bytes) and the ``kept`` bytes. A span boundary may fall inside a multi-byte character.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text are duplicates of each
    other, but neither counts as earlier. Segments are considered identical if 128 bits of their hashes match.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES or max_bucket_size < 1:
        raise ValueError(
            f"need 1 <= min_bytes <= {MAX_MIN_BYTES} and bucket_pieces >= 1"
        )
    max_bucket_size = min(
        max_bucket_size, (suffix_array.MAX_BYTES - _ARRAY_BYTES) // (2 * min_bytes)
    )
    texts = docs.select(
        row_key(), F.lit(0).alias("base"), to_utf8_bytes("text").alias("data")
    )
    repeated_spans = reduce(
        DataFrame.union,
        _find_repeated_spans(texts, min_bytes, keep_first, max_bucket_size),
    )
    spans_by_row = repeated_spans.groupBy("row").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data, doc_spans in rows:
            removed = spans.merged(doc_spans or ())
            yield doc_id, len(data), removed, spans.replaced(data, removed, b"")

    joined = salted_join(texts, spans_by_row, ["row"], "left").select(
        "row.doc_id", "data", "spans"
    )
    return map_rows(
        joined,
        remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary",
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, keep_first: bool, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans (``row``, ``start``, ``end``) whose union covers exactly the repeated windows."""
    for anchor_length in _anchor_lengths(window):
        segments = anchors.build_segments(texts, window, anchor_length)
        repeated_anchors = settle(
            segments.groupBy("anchor").count().filter(F.col("count") > 1)
        )
        segments = settle(
            salted_join(
                segments,
                repeated_anchors.select("anchor"),
                ["anchor"],
                counts=repeated_anchors,
            )
        )
        first = F.min(F.struct("row", "start", "size", "base")).alias("first")
        distinct_segments = settle(
            segments.groupBy("anchor", "digest").agg(first, F.count("*").alias("count"))
        )
        yield settle(
            _find_duplicate_segments(
                segments, distinct_segments.filter(F.col("count") > 1), keep_first
            )
        )
        if anchor_length == window:
            return

        buckets = settle(
            distinct_segments.groupBy("anchor").count().filter(F.col("count") > 1)
        )
        candidates = salted_join(
            distinct_segments.select("anchor", "first.*"),
            buckets,
            ["anchor"],
            counts=buckets,
        )
        candidates = settle(_with_bytes(candidates, texts))
        total, largest = (
            stat or 0 for stat in buckets.agg(F.sum("count"), F.max("count")).first()
        )
        limit = min(
            max_bucket_size,
            max(_SMALL_BUCKET, 2 * total // get_shuffle_partitions(texts.sparkSession)),
        )
        within_limit = F.col("count") <= limit
        yield settle(
            _find_repeated_windows(candidates.filter(within_limit), window, keep_first)
        )
        if largest <= limit:
            return
        texts = settle(
            candidates.filter(~within_limit).select(
                "row", F.col("start").alias("base"), "data"
            )
        )


def _anchor_lengths(window: int) -> list[int]:
    """Return anchor lengths in ascending order. Longer anchors leave fewer candidates per window."""
    max_candidates = math.ceil(window * 2 / 3)
    return sorted(
        {
            window - count + 1
            for count in (max_candidates, math.isqrt(max_candidates), 1)
        }
    )


def _find_duplicate_segments(
    segments: DataFrame, duplicate_groups: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the spans of segments that are exact duplicates."""
    matches = salted_join(
        segments,
        duplicate_groups.drop("count"),
        ["anchor", "digest"],
        counts=duplicate_groups,
    )
    if keep_first:
        matches = matches.filter(
            (F.col("row") != F.col("first.row"))
            | (F.col("start") != F.col("first.start"))
        )
    return matches.select("row", "start", (F.col("start") + F.col("size")).alias("end"))


def _with_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each segment's bytes as ``data``. Segments are grouped first, so each text is joined only once."""
    segment_list = F.collect_list(F.array("anchor", "count", "start", "size")).alias(
        "wanted"
    )
    grouped = segments.groupBy("row", "base").agg(segment_list)

    def extract_bytes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, base, data, text_segments in rows:
            for anchor, count, start, size in text_segments:
                yield anchor, count, row, start, data[
                    start - base : start - base + size
                ]

    joined = (
        texts.dropDuplicates(["row", "base"])
        .join(grouped, ["row", "base"])
        .select("row", "base", "data", "wanted")
    )
    return map_rows(
        joined,
        extract_bytes,
        f"anchor long, count long, row {_get_row_key_type(texts)}, start int, data binary",
    )


def _find_repeated_windows(
    segments: DataFrame, window: int, keep_first: bool
) -> DataFrame:
    """Return the spans of windows that repeat among each anchor's distinct segments."""

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        buckets = (list(bucket) for _, bucket in groupby(rows, itemgetter(0)))
        for batch in batch_by_size(
            buckets,
            lambda bucket: sum(len(segment[3]) for segment in bucket),
            _ARRAY_BYTES,
        ):
            _, keys, starts, texts = zip(
                *(segment for bucket in batch for segment in bucket)
            )
            for segment_idx, start, end in find_repeated_runs(
                texts, window, keep_first
            ):
                yield keys[segment_idx], starts[segment_idx] + start, starts[
                    segment_idx
                ] + end

    partitioned = segments.select("anchor", "row", "start", "data").repartition(
        "anchor"
    )
    partitioned = partitioned.sortWithinPartitions("anchor", "row", "start")
    return map_rows(
        partitioned,
        search_partition,
        f"row {_get_row_key_type(segments)}, start int, end int",
    )


def find_repeated_runs(
    texts: tuple[bytes, ...], window: int, keep_first: bool
) -> Iterator[tuple[int, int, int]]:
    """Return runs of repeated windows as (text index, start, end). Each text must be at least one window long."""
    bounds = offsets([len(text) for text in texts])
    is_start = np.zeros(bounds[-1], bool)
    is_start[concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)] = True
    suffixes, lcp = suffix_array.build_suffix_array(b"".join(texts), is_start, window)
    lpf = suffix_array.longest_previous_factors(suffixes, lcp, window)
    if not keep_first:
        # Negate the positions to match later occurrences instead of earlier ones.
        lpf = np.maximum(
            lpf, suffix_array.longest_previous_factors(-suffixes, lcp, window)
        )
    positions = np.sort(suffixes[lpf >= window])
    text_idx = np.searchsorted(bounds, positions, side="right") - 1
    run_offsets = np.flatnonzero(np.diff(positions + text_idx, prepend=-2) != 1)
    starts = positions[run_offsets] - bounds[text_idx[run_offsets]]
    ends = starts + np.diff(run_offsets, append=len(positions)) + window - 1
    return zip(text_idx[run_offsets].tolist(), starts.tolist(), ends.tolist())


def _get_row_key_type(df: DataFrame) -> str:
    return df.schema["row"].dataType.simpleString()
