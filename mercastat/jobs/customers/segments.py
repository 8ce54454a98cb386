"""Customer clustering into labeled marketing segments and personas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import money_sum
from mercastat.functions.dates import SECONDS_PER_DAY, seconds_between
from mercastat.jobs import job
from mercastat.operators.clustering import silhouette, with_clusters
from mercastat.operators.customers import recency_frequency_monetary
from mercastat.operators.frames import number, summarize
from mercastat.operators.quantiles import keep_below_quantile, quantiles
from mercastat.operators.transforms import scale_by_maximum
from mercastat.plans.marketplace import CUSTOMER_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

# Ordered by mean spend, descending.
SEGMENTS = ["premium", "loyal", "low_value", "lost"]

# Conditions are evaluated in order against each cluster's means; the first match sets the persona.
PERSONAS = {
    "happy_vip": "score > 4.5 AND spend > 250",
    "angry_waiting": "score < 3 AND days > 20",
    "satisfied_standard": "score > 4 AND spend <= 150",
    "neutral": "true",
}


def _compute_cluster_means(customers: DataFrame, columns: list[str]) -> DataFrame:
    return materialize(
        summarize(
            customers,
            ["cluster"],
            n_people=F.count("*"),
            **{name: F.avg(name) for name in columns},
        )
    )


@job
def rfm_segments(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM).

    The top 1% of spenders are excluded because they would form their own cluster. Also writes
    ``segment_profiles`` and the ``scaled_medians`` of recency and spend.
    """
    marketplace = Marketplace(spark, data_dir)
    rfm_cols = ["recency", "frequency", "monetary"]
    orders = marketplace.customer_orders().join(marketplace.order_values(), "order_id")
    customers = recency_frequency_monetary(
        orders, CUSTOMER_KEY, "purchased_at", "value"
    )
    customers = materialize(
        keep_below_quantile(customers, ["monetary"], 0.99).filter("monetary >= 0")
    )
    log_transformed = customers.withColumns(
        {"log_frequency": F.log1p("frequency"), "log_monetary": F.log1p("monetary")}
    )
    clustered = with_clusters(
        log_transformed, ["recency", "log_frequency", "log_monetary"], len(SEGMENTS)
    )

    spend_rank = F.row_number().over(Window.orderBy(F.desc("monetary"), "cluster"))
    profiles = _compute_cluster_means(clustered, rfm_cols).withColumn(
        "segment", F.element_at(F.lit(SEGMENTS), spend_rank)
    )
    segmented = clustered.join(
        F.broadcast(profiles.select("cluster", "segment")), "cluster"
    )
    if output:
        output.write(
            "segment_profiles", profiles.select("segment", "n_people", *rfm_cols)
        )
        recency, monetary = (
            quantiles(segmented, name, {name: 0.5}, ["segment"])
            for name in ("recency", "monetary")
        )
        output.write(
            "scaled_medians",
            scale_by_maximum(
                recency.join(monetary, "segment"), ["recency", "monetary"]
            ),
        )
    return segmented.select(CUSTOMER_KEY, *rfm_cols, "segment")


@job
def customer_personas(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Cluster customers by spend, review score and delivery time, assign personas and compute the silhouette score.

    Also writes ``cluster_profiles`` with each cluster's means, standardized centroid and persona.
    """
    marketplace = Marketplace(spark, data_dir)
    features = ["spend", "score", "days"]
    orders = (
        marketplace.customer_orders()
        .join(marketplace.order_values(), "order_id")
        .join(marketplace.review_scores(), "order_id")
    )
    mean_delivery_days = (
        F.avg(seconds_between("purchased_at", "delivered_at")) / SECONDS_PER_DAY
    )
    customers = summarize(
        orders,
        [CUSTOMER_KEY],
        spend=money_sum("value"),
        score=F.avg("review_score"),
        days=mean_delivery_days,
    )
    clustered = with_clusters(
        materialize(customers.filter("spend < 1000 AND days > 0 AND days < 60")),
        features,
        4,
    )

    standardized_cols = [f"z_{name}" for name in features]
    persona = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in PERSONAS.items())
    )
    profiles = _compute_cluster_means(
        clustered, [*features, *standardized_cols]
    ).withColumn("persona", persona)
    if output:
        output.write("cluster_profiles", profiles)
    labeled = clustered.join(
        F.broadcast(profiles.select("cluster", "persona")), "cluster"
    )
    silhouette_score = number(silhouette(clustered, standardized_cols)).alias(
        "silhouette"
    )
    return labeled.select(
        CUSTOMER_KEY, *features, "cluster", "persona", silhouette_score
    )
