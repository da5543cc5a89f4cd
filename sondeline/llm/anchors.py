"""Split texts into overlapping segments so that identical windows fall into segments with the same key.

A window's anchor is its minimizer, the n-gram with the smallest hash (Roberts et al., 2004), and depends only on
the window's content. Consecutive windows usually share an anchor, and those that do form one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from sondeline.llm.arrays import offsets, concat_ranges, find_run_starts
from sondeline.llm.tasks import batch_by_size

_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_segments(texts: DataFrame, window_size: int, ngram_size: int) -> DataFrame:
    """Segment ``texts`` (``row``, ``base``, ``data``), where ``base`` is the byte offset of ``data`` in its document.

    Every window of ``window_size`` bytes lies in exactly one segment. A segment has ``row``, ``base``, its ``start``
    offset in the document, its ``size``, its minimizer hash (``anchor``) and its content hash (``digest``).
    """
    fields = StructType.fromDDL(
        "base int, start int, size int, anchor long, digest long"
    )
    schema = StructType([texts.schema["row"], *fields])

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases = batch["base"].to_numpy()
            for chunk_group in batch_by_size(
                _iter_overlapping_chunks(batch["data"], window_size),
                lambda x: len(x[2]),
                _CHUNK_BYTES,
            ):
                text_indices, chunk_offsets, chunks = zip(*chunk_group)
                chunk_idx, starts, *rest = compute_segments(
                    chunks, window_size, ngram_size
                )
                text_idx = np.array(text_indices)[chunk_idx]
                starts = (
                    bases[text_idx] + np.array(chunk_offsets)[chunk_idx] + starts
                ).astype(np.int32)
                yield pa.record_batch(
                    [batch["row"].take(text_idx), bases[text_idx], starts, *rest],
                    schema.names,
                )

    return texts.select("row", "base", "data").mapInArrow(segment_batches, schema)


def compute_segments(
    texts: tuple[bytes, ...], window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, size, anchor and digest. Every text must contain a full window."""
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    window_starts = concat_ranges(bounds[:-1], np.diff(bounds) - window_size + 1)
    anchor_offsets = _find_minimizers(data, window_size, ngram_size)[window_starts]
    run_starts = find_run_starts(anchor_offsets)
    starts = window_starts[run_starts]
    sizes = np.diff(run_starts, append=len(window_starts)) + window_size - 1
    anchors, digests = (
        np.array(
            [
                xxh3_64_intdigest(data[a:b])
                for a, b in zip(begin.tolist(), (begin + size).tolist())
            ],
            np.uint64,
        )
        for begin, size in ((anchor_offsets[run_starts], ngram_size), (starts, sizes))
    )
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    return (
        text_idx,
        starts - bounds[text_idx],
        sizes.astype(np.int32),
        anchors.view(np.int64),
        digests.view(np.int64),
    )


def _iter_overlapping_chunks(
    texts: pa.Array, window_size: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (text index, offset, bytes) for overlapping chunks of bounded size that cover each window once."""
    for index, value in enumerate(texts):
        text = value.as_py()
        for start in range(0, len(text) - window_size + 1, _CHUNK_BYTES):
            yield index, start, text[start : start + _CHUNK_BYTES + window_size - 1]


def _find_minimizers(data: bytes, window_size: int, ngram_size: int) -> np.ndarray:
    """Return the offset of each window's minimizer, choosing the leftmost on ties."""
    hashes = (np.frombuffer(data, np.uint8) + np.uint32(1)) * _HASH_MULTIPLIER
    for step in _doubling_steps(ngram_size):
        hashes = ((hashes[:-step] ^ hashes[:-step] >> 15) * _HASH_MULTIPLIER) + hashes[
            step:
        ]
    packed_minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    for step in _doubling_steps(window_size - ngram_size + 1):
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
    return packed_minima & ((1 << 31) - 1)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding-window aggregate over ``width`` positions by repeated doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
