"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline.primitives.joins import salted_join
from sondeline.session import materialize

# Once the graph is contracted to at most this many edges (a few megabytes), it is labeled in a single task.
TASK_EDGES_SETTING = "spark.sondeline.taskEdges"
DEFAULT_TASK_EDGES = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected edges (``a``, ``b``) with a representative of its ``component``.

    Each iteration merges every node into the node with the lowest seeded hash in its neighborhood. This removes a
    constant fraction of nodes on average, so the iteration count is logarithmic regardless of graph diameter.
    """
    max_task_edges = int(
        edges.sparkSession.conf.get(TASK_EDGES_SETTING, str(DEFAULT_TASK_EDGES))
    )
    edges = materialize(edges.select("a", "b"))
    leader_mappings = []
    while edges.count() > max_task_edges:
        leader_mappings.append(
            materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    labels = _label_small_graph(edges)
    for leaders in reversed(leader_mappings):
        joined = salted_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), side) for side in ("a", "b"))
    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .withColumn("winner", F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")))
        .groupBy("node")
        .agg(F.min_by("winner", F.least(hash_a, hash_b)).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for side in ("a", "b"):
        joined = salted_join(
            joined,
            leaders.toDF(side, f"leader_{side}"),
            [side],
            counts=edges.groupBy(side).count(),
        )
    leader_cols = ("leader_a", "leader_b")
    leader_edges = joined.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return leader_edges.filter(F.col("a") != F.col("b")).distinct()


def _label_small_graph(edges: DataFrame) -> DataFrame:
    # Nested so that it is serialized with the task and executors do not need to import this package.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        nodes = list(parents)
        columns = [
            pa.array(values, pa.int64())
            for values in (nodes, [find_root(node) for node in nodes])
        ]
        yield pa.record_batch(columns, names=["node", "component"])

    return edges.coalesce(1).mapInArrow(union_find, "node long, component long")
