"""Nearest neighbor search by inner product, implemented as a block matrix join on int8 codes.

Vectors are quantized once and packed into blocks. Each task holds one query block in memory and streams through a
stripe of candidate blocks. Multiplying two tiles of codes estimates every score within a proven error bound. Only
pairs whose upper bound reaches the query's current k-th best score are rescored from the original vectors, so
quantization does not reduce recall. The per-stripe top-k lists are then merged with a heap.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline.llm.arrays import concat_ranges, find_run_starts
from sondeline.llm.corpus import settle
from sondeline.llm.tasks import map_rows
from sondeline.session import get_shuffle_partitions

_CODE_LIMIT = 127
# Up to this dimension, dot products of codes are exact in float32, which is the fastest type for BLAS.
_EXACT_IN_FLOAT32 = 2**24 // _CODE_LIMIT**2
# Tolerance for rounding in the error bounds themselves, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-9
_TILE_QUERIES = 128
_MAX_BATCH_ELEMENTS = 1 << 20
_MAX_BLOCKS_PER_STRIPE = 512
_BLOCK_SCHEMA = (
    "block long, dimension int, ids binary, vectors binary, codes binary, scales binary"
)


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 2_048,
    query_block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (summed in double precision). Ties go to the
    smaller id, and a candidate with the same id as the query is excluded. The block sizes set the average number
    of vectors a task holds from each side; the candidates are shuffled once per query block.

    Rows with a null id are ignored, as are vectors that are null, empty or all zero or contain a null or non-finite
    value. For duplicate ids, the first vector in array order is used. Only vectors of equal dimension are compared.
    """
    if min(k, block_rows, query_block_rows) < 1:
        raise ValueError("k and the block sizes must be positive")
    query_blocks, num_query_blocks = _build_quantized_blocks(queries, query_block_rows)
    candidate_blocks, num_candidate_blocks = _build_quantized_blocks(
        candidates, block_rows, copies=k + 1
    )
    target_stripes = math.ceil(
        get_shuffle_partitions(queries.sparkSession) / num_query_blocks
    )
    num_stripes = min(
        num_candidate_blocks,
        max(target_stripes, math.ceil(num_candidate_blocks / _MAX_BLOCKS_PER_STRIPE)),
    )

    task_keys = ["query_block", "stripe", "dimension"]
    query_blocks = query_blocks.withColumns(
        {"query_block": F.col("block"), "is_candidate": F.lit(False)}
    )
    query_blocks = query_blocks.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), F.lit(num_stripes - 1)))
    )
    candidate_blocks = candidate_blocks.withColumns(
        {"stripe": F.col("block") % num_stripes, "is_candidate": F.lit(True)}
    )
    candidate_blocks = candidate_blocks.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    partitioned_blocks = (
        query_blocks.unionByName(candidate_blocks)
        .repartitionById(
            num_query_blocks * num_stripes,
            (F.col("query_block") * num_stripes + F.col("stripe")).cast("int"),
        )
        .sortWithinPartitions(*task_keys, "is_candidate")
        .select(*task_keys, "is_candidate", "ids", "vectors", "codes", "scales")
    )
    partial_results = map_rows(
        partitioned_blocks,
        lambda rows: _search(rows, k),
        "query_id long, ids array<long>, scores array<double>",
    )
    by_query = partial_results.repartition("query_id").sortWithinPartitions("query_id")
    return map_rows(
        by_query,
        lambda rows: _merge(rows, k),
        "query_id long, rank int, vec_id long, score double",
    )


@dataclass(frozen=True)
class Block:
    """A batch of vectors with their ids and int8 codes. Each vector is approximately its codes times its scale."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray

    @classmethod
    def quantize(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        """Quantize non-zero vectors to int8, scaling each so its largest absolute value maps to the code limit."""
        scales = np.abs(vectors).max(axis=1) / _CODE_LIMIT
        return cls(
            ids, vectors, np.rint(vectors / scales[:, None]).astype(np.int8), scales
        )

    @classmethod
    def from_bytes(
        cls, ids: bytes, vectors: bytes, codes: bytes, scales: bytes
    ) -> "Block":
        """Deserialize a block from the output of :meth:`to_bytes`."""
        ids = np.frombuffer(ids, np.int64)
        vectors = np.frombuffer(vectors)
        codes = np.frombuffer(codes, np.int8)
        return cls(
            ids,
            vectors.reshape(len(ids), -1),
            codes.reshape(len(ids), -1),
            np.frombuffer(scales),
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each array to bytes, keyed by field name."""
        return {name: values.tobytes() for name, values in vars(self).items()}

    def rows(self, row_slice: slice) -> "Block":
        """Return a block containing the given slice of rows."""
        return Block(*(values[row_slice] for values in vars(self).values()))


class Tile:
    """A block prepared for matrix multiplication, with precomputed norms and quantization errors."""

    def __init__(self, block: Block):
        self.block = block
        self._codes = block.codes.astype(
            np.float32 if block.codes.shape[1] <= _EXACT_IN_FLOAT32 else np.float64
        )
        self._norms = np.linalg.norm(block.vectors, axis=1)
        self._errors = np.linalg.norm(
            block.vectors - block.codes * block.scales[:, None], axis=1
        )
        self._errors += self._norms * _ROUNDING_TOLERANCE

    def estimate(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return all pairwise inner products estimated from the codes, and an error bound for each.

        With q = q' + e and x = x' + f, Cauchy-Schwarz gives |qx - q'x'| <= |e||x| + (|q| + |e|)|f|.
        """
        products = (self._codes @ other._codes.T) * np.outer(
            self.block.scales, other.block.scales
        )
        return products, np.stack([self._errors, self._norms + self._errors], 1) @ [
            other._norms,
            other._errors,
        ]


class _TopK:
    """Running top-k candidates for one tile of queries. Empty slots have a score of negative infinity."""

    def __init__(self, queries: Block, k: int):
        self._tile, self._k = Tile(queries), k
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._scores = np.full((len(queries.ids), k), -np.inf)

    def offer(self, tile: Tile) -> None:
        queries, candidates = self._tile.block, tile.block
        estimates, errors = self._tile.estimate(tile)
        is_not_self = queries.ids[:, None] != candidates.ids
        cutoffs = self._scores[:, -1]
        if np.isinf(cutoffs).any() and len(candidates.ids) >= self._k:
            lower_bounds = np.where(is_not_self, estimates - errors, -np.inf)
            cutoffs = np.maximum(
                cutoffs, np.partition(lower_bounds, -self._k)[:, -self._k]
            )
        rows, columns = np.nonzero(
            is_not_self & (estimates + errors >= cutoffs[:, None])
        )
        batch_size = max(1, _MAX_BATCH_ELEMENTS // queries.vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            query_idx = rows[start : start + batch_size]
            candidate_idx = columns[start : start + batch_size]
            # Sum from left to right so that identical vectors get identical scores regardless of their block.
            scores = np.cumsum(
                queries.vectors[query_idx] * candidates.vectors[candidate_idx], axis=1
            )[:, -1]
            self._admit(query_idx, candidates.ids[candidate_idx], scores)

    def lists(self) -> Iterator[tuple]:
        for query_id, ids, scores in zip(
            self._tile.block.ids.tolist(), self._ids, self._scores
        ):
            yield query_id, ids[scores > -np.inf], scores[scores > -np.inf]

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        query_idx = np.concatenate(
            [np.arange(len(self._ids)).repeat(self._k), query_idx]
        )
        ids = np.concatenate([self._ids.ravel(), ids])
        scores = np.concatenate([self._scores.ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            find_run_starts(query_idx[order])[:, None] + np.arange(self._k)
        ]
        self._ids, self._scores = ids[top_k_idx], scores[top_k_idx]


def _build_quantized_blocks(
    vectors: DataFrame, block_rows: int, copies: int | None = None
) -> tuple[DataFrame, int]:
    """Pack the valid vectors into quantized blocks, and return the blocks and their count.

    Among identical vectors, a block keeps only the ``copies`` smallest ids, since the rest always lose the tie-break.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    valid_vectors = settle(
        valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(embedding).alias("vector")
        )
    )
    num_blocks = max(1, math.ceil(valid_vectors.count() / block_rows))

    def pack_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        matrix = (
            table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        keep_idx = (
            slice(None) if copies is None else _limit_duplicate_rows(matrix, copies)
        )
        serialized = {
            name: [value]
            for name, value in Block.quantize(ids[keep_idx], matrix[keep_idx])
            .to_bytes()
            .items()
        }
        return pa.table({"block": [key[0]], "dimension": [key[1]], **serialized})

    # Assign blocks by id hash so that a retried task packs the same vectors.
    keyed_vectors = valid_vectors.withColumns(
        {
            "block": F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)),
            "dimension": F.size("vector"),
        }
    )
    return (
        keyed_vectors.groupBy("block", "dimension").applyInArrow(
            pack_block, _BLOCK_SCHEMA
        ),
        num_blocks,
    )


def _limit_duplicate_rows(matrix: np.ndarray, copies: int) -> np.ndarray:
    """Return the indices of the first ``copies`` occurrences of each distinct row."""
    row_bytes = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    _, group_ids, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    return np.argsort(group_ids, kind="stable")[concat_ranges(0, counts) < copies]


def _search(rows: Iterator[tuple], k: int) -> Iterator[tuple]:
    for _, blocks in groupby(rows, itemgetter(0, 1, 2)):
        top_k_by_tile: list[_TopK] = []
        for _, _, _, is_candidate, *serialized in blocks:
            block = Block.from_bytes(*serialized)
            if is_candidate:
                candidate_tile = Tile(block)
                for top_k in top_k_by_tile:
                    top_k.offer(candidate_tile)
            else:
                tile_starts = range(0, len(block.ids), _TILE_QUERIES)
                top_k_by_tile = [
                    _TopK(block.rows(slice(start, start + _TILE_QUERIES)), k)
                    for start in tile_starts
                ]
        for top_k in top_k_by_tile:
            yield from top_k.lists()


def _merge(rows: Iterator[tuple], k: int) -> Iterator[tuple]:
    for query_id, partial_results in groupby(rows, itemgetter(0)):
        candidates = (
            (-score, vec_id)
            for _, ids, scores in partial_results
            for vec_id, score in zip(ids, scores)
        )
        for rank, (neg_score, vec_id) in enumerate(heapq.nsmallest(k, candidates), 1):
            yield query_id, rank, vec_id, -neg_score
