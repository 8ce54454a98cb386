"""Directed, weighted graphs stored as edge lists with the columns ``source``, ``target`` and ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import sum_or_zero
from mercastat.operators.frames import join_summary, summarize


def flow_edges(df: DataFrame, source: str, target: str, amount: str) -> DataFrame:
    """Build one edge per source-target pair, weighted by the sum of ``amount``."""
    return summarize(
        df,
        [F.col(source).alias("source"), F.col(target).alias("target")],
        weight=F.sum(amount),
    )


def subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the ``node`` column of ``nodes``, excluding self-loops."""
    for endpoint in ("source", "target"):
        edges = edges.join(
            nodes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    return edges.filter("source != target").select("source", "target", "weight")


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Compute degree, weight and centrality per ``node`` in the edge list, each prefixed with ``out_`` and ``in_``.

    Centrality is the out-degree or in-degree divided by the number of other nodes.
    """
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    aggregates = {}
    for direction, endpoint in (("out", "source"), ("in", "target")):
        aggregates[f"{direction}_degree"] = F.count_if(F.col("end") == endpoint).cast(
            "int"
        )
        aggregates[f"{direction}_weight"] = sum_or_zero(
            F.when(F.col("end") == endpoint, F.col("weight"))
        )
    nodes = summarize(endpoints, ["node"], **aggregates)
    scores = {
        f"{direction}_centrality": F.try_divide(f"{direction}_degree", "others")
        for direction in ("out", "in")
    }
    return (
        join_summary(nodes, summarize(nodes, others=F.count("*") - 1))
        .withColumns(scores)
        .drop("others")
    )
