"""Helpers for running Python in Spark tasks, with Arrow data split into batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for the arrays derived from one batch to fit in the CPU cache.
BATCH_BYTES = 1 << 19
_BATCH_ROWS = 256


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, escaping each invalid byte as one surrogate character. Inverse of :func:`encode_utf8`."""
    return data.decode(errors="surrogateescape")


def encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, restoring any invalid bytes escaped by :func:`decode_utf8`."""
    return text.encode(errors="surrogateescape")


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], Sequence | pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to batches of complete UTF-8 texts. It must return one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(batch), arrow_type) for batch in _iter_text_batches(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return process_texts(to_utf8_bytes(text))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, in order, without materializing the partition.

    Numeric and boolean arrays are passed as NumPy arrays, and everything else as plain Python values.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in batch_by_size(
            func(_iter_row_tuples(batches)), _estimate_record_size
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(records, arrow_type))

    return df.mapInArrow(process_partition, spark_type)


def batch_by_size(
    items: Iterable, get_size: Callable[..., int], limit: int = BATCH_BYTES
) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each batch once its total size reaches or exceeds ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    )
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end].to_pylist()


def _iter_row_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from zip(*map(_values, batch.slice(start, _BATCH_ROWS).columns))


def _values(column: pa.Array) -> Iterable:
    is_numeric_list = pa.types.is_list(column.type) and pa.types.is_primitive(
        column.type.value_type
    )
    return (
        column.to_numpy(zero_copy_only=False) if is_numeric_list else column.to_pylist()
    )


def _estimate_record_size(record: tuple) -> int:
    return sum(8 + len(value) if isinstance(value, Sized) else 8 for value in record)
