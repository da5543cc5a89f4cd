"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from sondeline.session import materialize, get_shuffle_partitions

# A table is broadcast if its estimated in-memory size is at most this many bytes.
BROADCAST_BYTES_SETTING = "spark.sondeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 24 << 20

# Target number of rows per salt value. Only the most frequent keys are salted, which bounds the size of the
# hot-key broadcast; any other key accounts for at most 1 / MAX_SALTED_KEYS of the rows.
ROWS_PER_SALT = 100
MAX_SALTED_KEYS = 4_096
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4

_SLOT_BYTES = 8


class LookupTable:
    """A lookup table that estimates its size once and chooses a join strategy accordingly.

    Small tables are broadcast, and large ones use :func:`salted_join`. The input should be cheap to re-read.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str]):
        self._entries = lookup_df
        self._on = list(on)
        limit = int(
            lookup_df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self._is_small = (
            lookup_df.agg(
                F.sum(_estimate_bytes(F.struct("*"), lookup_df.schema))
            ).first()[0]
            or 0
        ) <= limit

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self._is_small:
            return df.join(F.broadcast(self._entries), self._on, how)
        return salted_join(df, self._entries, self._on, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df`` and join ``df`` to it using a :class:`LookupTable`."""
    return LookupTable(materialize(lookup_df), on).join(df, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that mitigates skew by salting hot keys and replicating their lookup rows per salt.

    ``how`` is inner, left, left_semi or left_anti. Pass precomputed row counts per key (in a ``count`` column)
    as ``counts`` to avoid an extra scan of ``df``. Approximate counts give the same result.
    """
    on = list(on)
    counts = df.groupBy(*on).count() if counts is None else counts
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salts_per_key = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(max_salts))
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_SALTED_KEYS)
        .select(*on, salts_per_key.cast("int").alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, a hash-based salt is stable across task retries.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *_hashable_fields(F.struct("*"), df.schema)),
        num_salts,
    )
    salted = df.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
    replicated = lookup_df.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(
        replicated.drop("_salts").hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def _hashable_fields(col: Column, dtype: DataType) -> Iterator[Column]:
    """Yield the column if Spark can hash it, otherwise any hashable nested struct fields."""
    if _is_hashable(dtype):
        yield col
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from _hashable_fields(col[field.name], field.dataType)


def _is_hashable(dtype: DataType) -> bool:
    match dtype:
        case StructType():
            return all(_is_hashable(field.dataType) for field in dtype)
        case ArrayType():
            return _is_hashable(dtype.elementType)
        case _:
            return not isinstance(dtype, MapType | VariantType)


def _estimate_bytes(col: Column, dtype: DataType) -> Column:
    """Estimate the column's size per row in bytes: a fixed-width slot plus any variable-length data."""
    slot_size = F.lit(_SLOT_BYTES).cast("long")
    match dtype:
        case StructType():
            data_size = sum(
                (_estimate_bytes(col[field.name], field.dataType) for field in dtype),
                F.lit(0),
            )
        case ArrayType():
            data_size = F.aggregate(
                col,
                slot_size,
                lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
            )
        case MapType():
            return _estimate_bytes(
                F.map_keys(col), ArrayType(dtype.keyType)
            ) + _estimate_bytes(F.map_values(col), ArrayType(dtype.valueType))
        case StringType() | BinaryType():
            data_size = F.octet_length(col)
        case _:
            return slot_size
    return slot_size + F.coalesce(data_size, F.lit(0))
