"""Connected components of a graph of any size and shape, using iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import look_up, max_group_rows
from basketry.sources.scratch import materialize


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place; `roots[i]` is the smallest member of i's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _elect_leaders(edges: DataFrame, round_number: int) -> DataFrame:
    """Assign each node a `leader`: the lowest-ranked node among itself and its neighbours.

    The first round ranks by node id, which contracts a star centred on its smallest node in one
    step. Later rounds rank by hash, so that long chains also shrink by a constant factor.
    """

    def rank(column: str) -> Column:
        return (
            F.xxhash64(F.lit(round_number), column) if round_number else F.col(column)
        )

    min_node = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = look_up(edges, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint)
    leader_cols = ("new_a", "new_b")
    contracted = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return contracted.filter("a != b").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in `edges` (a long, b long).

    Each component is labelled with the id of one of its nodes. Every round merges nodes into
    their leaders using partial aggregation and splittable joins, so a high-degree node cannot
    skew a single task. The expected number of rounds is logarithmic, and each is materialized to
    shared storage. Once the remaining edge count fits in one task, that task finishes the graph.
    """
    edges = materialize(edges)
    round_leaders = []
    while not round_leaders or edges.count() > max_group_rows(edges.sparkSession):
        round_leaders.append(materialize(_elect_leaders(edges, len(round_leaders))))
        edges = materialize(_contract_edges(edges, round_leaders[-1]))
    labels = edges.coalesce(1).mapInArrow(
        _find_local_components, "node long, component long"
    )
    for leaders in reversed(round_leaders):
        joined = look_up(leaders, labels.toDF("leader", "component"), "leader", "left")
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels
