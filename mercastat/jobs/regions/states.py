"""Interstate trade flows and differentially private state-level statistics."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.frames import summarize
from mercastat.operators.graph import degree_centrality, flow_edges, subgraph
from mercastat.operators.privacy import privacy_error_curve, private_means
from mercastat.plans.marketplace import LINE_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

STATE = "customer_state"
EPSILON = 0.5
ORDER_VALUE_BOUNDS = (0.0, 1000.0)


@job
def state_flow_centrality(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute degree centrality for the top ten states by inbound volume, using routes with more than 100 order lines.

    Also writes those routes as weighted ``edges``.
    """
    marketplace = Marketplace(spark, data_dir)
    lines = marketplace.look_up(marketplace.table("order_items"), "sellers", LINE_KEY)
    parcels = summarize(lines, ["order_id", "seller_state"], n_lines=F.count("*"))
    flows = materialize(
        flow_edges(
            parcels.join(marketplace.customer_orders(), "order_id"),
            "seller_state",
            STATE,
            "n_lines",
        )
    )
    inbound_totals = summarize(
        flows, [F.col("target").alias("node")], n_received=F.sum("weight")
    )
    top_states = materialize(
        inbound_totals.orderBy(F.desc("n_received"), "node").limit(10)
    )
    edges = subgraph(flows.filter("weight > 100"), top_states)
    if output:
        output.write("edges", edges)
    count_cols = ["out_degree", "in_degree", "out_weight", "in_weight"]
    centrality = top_states.join(degree_centrality(edges), "node", "left").fillna(
        0, count_cols
    )
    return centrality.selectExpr(
        "node AS state", "n_received", *count_cols, "out_centrality", "in_centrality"
    )


@job
def private_state_spend(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compute mean order value with order-level differential privacy for the top five states by order count.

    Only ``private_mean`` is intended for external release, and each run draws new noise. Also writes
    ``error_by_epsilon`` for the smallest of the five states, which is most affected by the noise.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = marketplace.customer_orders().join(marketplace.order_values(), "order_id")
    top_states = (
        private_means(orders, "value", [STATE], ORDER_VALUE_BOUNDS, EPSILON)
        .orderBy(F.desc("n"), STATE)
        .limit(5)
    )
    if output:
        smallest_state = top_states.orderBy("n", F.desc(STATE)).limit(1)
        output.write(
            "error_by_epsilon",
            privacy_error_curve(
                smallest_state, [STATE], np.linspace(0.05, 2, 50).tolist()
            ),
        )
    return top_states.withColumnRenamed("n", "n_orders")
