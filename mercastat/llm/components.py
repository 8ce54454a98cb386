"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.operators.frames import summarize
from mercastat.operators.joins import salted_join
from mercastat.session import materialize


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id it is connected to.

    ``edges`` is an edge list with two integer columns. The smallest node of each component is omitted from the result.
    Each task first contracts its local components into stars, about ``edges_per_task`` edges at a time, which avoids
    most of the passes over the full graph.
    """
    edges = materialize(edges.toDF("node", "component").filter("node != component"))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _compute_local_components(buffer)
                buffer = []
        if buffer:
            yield _compute_local_components(buffer)

    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    forest = materialize(
        edges.coalesce(num_partitions).mapInArrow(
            contract_partition, "node long, component long"
        )
    )
    while not _is_star_forest(forest):
        forest = materialize(_small_star(materialize(_large_star(forest))))
    return forest


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(size)``, given edges between ``src`` and ``dst``."""
    roots = np.arange(size)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate(pa.concat_batches(batches).columns, dtype=np.int64),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch([nodes, roots], ["node", "component"]).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with a single outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    node_stats = summarize(
        endpoints, ["node"], points=F.bool_or("points"), edges=F.count("*")
    )
    return node_stats.filter("points AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    min_neighbors = edges.groupBy(F.col("node").alias("component")).agg(
        F.min("component").alias("least")
    )
    joined = salted_join(edges, min_neighbors, ["component"], ["node"], "left")
    return joined.selectExpr(
        "node", "coalesce(least, component) AS component"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    joined = salted_join(
        edges,
        summarize(edges, ["node"], least=F.min("component")),
        ["node"],
        ["component"],
    )
    return joined.selectExpr(
        "if(component = least, node, component) AS node", "least AS component"
    ).distinct()
