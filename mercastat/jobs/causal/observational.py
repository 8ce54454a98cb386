"""Treatment effects of freight, weight and photos, estimated by adjusting for confounders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.binning import Binning
from mercastat.operators.causal import (
    estimate_average_effects,
    naive_effect,
    with_propensity,
    with_uplift,
)
from mercastat.operators.density import histogram
from mercastat.operators.frames import join_summary, summarize
from mercastat.operators.neighbors import nearest_value_join
from mercastat.operators.quantiles import with_quantile_bucket
from mercastat.plans.marketplace import LINE_KEY, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

VOLUME_SEGMENTS = ["small", "medium", "large", "bulky"]


@job
def freight_propensity_matching(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Estimate the effect of freight above 20 on review score using propensity score matching.

    Each treated order is matched to the control with the nearest propensity score, given delivery days, weight and
    price. Also writes ``propensity_distributions`` for both groups before and after matching.
    """
    marketplace = Marketplace(spark, data_dir)
    confounders = ["days", "weight", "price"]
    delivered = marketplace.orders().filter("days > 0 AND days < 60")
    orders = delivered.join(marketplace.parcel_totals("inner"), "order_id").join(
        marketplace.review_scores(), "order_id"
    )
    orders = materialize(
        orders.selectExpr(
            "order_id", "review_score", "freight > 20 AS is_treated", *confounders
        )
    )
    scored = with_propensity(orders, "is_treated", confounders).drop(*confounders)
    treated = scored.filter("is_treated")
    controls = scored.filter("NOT is_treated")
    pairs = materialize(nearest_value_join(treated, controls, "propensity", "order_id"))
    if output:
        matched = treated.union(pairs.select("match.*"))
        stages = scored.withColumn("stage", F.lit("before")).union(
            matched.withColumn("stage", F.lit("after"))
        )
        output.write(
            "propensity_distributions",
            histogram(stages, "propensity", 50, ["stage", "is_treated"], (0, 1)),
        )
    flat_pairs = pairs.selectExpr(
        "order_id",
        "review_score",
        "propensity",
        "match.order_id AS control_order_id",
        "match.propensity AS control_propensity",
        "match.review_score AS control_score",
    )
    naive = summarize(orders, naive_effect=naive_effect("review_score", "is_treated"))
    return join_summary(
        join_summary(flat_pairs, naive),
        summarize(
            flat_pairs, matched_effect=F.expr("avg(review_score - control_score)")
        ),
    )


@job
def heavy_order_doubly_robust(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare four estimators of the effect of parcel weight above 5 kg on review score.

    The confounders are freight and price. Also writes ``propensity_distributions`` for checking overlap between heavy
    and light orders.
    """
    marketplace = Marketplace(spark, data_dir)
    confounders = ["freight", "price"]
    orders = (
        marketplace.parcel_totals("inner")
        .filter("price < 1000 AND freight < 150")
        .join(marketplace.review_scores(), "order_id")
    )
    orders = materialize(
        orders.selectExpr("review_score", "weight > 5000 AS is_heavy", *confounders)
    )
    scored = with_propensity(orders, "is_heavy", confounders, margin=0.05)
    if output:
        output.write(
            "propensity_distributions",
            histogram(scored, "propensity", 50, ["is_heavy"], (0, 1)),
        )
    return estimate_average_effects(scored, "review_score", "is_heavy", confounders)


@job
def photo_uplift(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Estimate each order line's price uplift from having three or more product photos versus fewer.

    Also writes ``mean_uplift`` per volume segment and overall (null segment), and a ``histogram`` of the uplift.
    """
    lines = (
        Marketplace(spark, data_dir)
        .product_lines()
        .filter(
            "price < 1000 AND product_weight_g < 30000 AND product_photos_qty > 0 AND volume_cm3 IS NOT NULL"
        )
        .selectExpr(
            *LINE_KEY,
            "product_photos_qty >= 3 AS is_treated",
            "price",
            "product_weight_g",
            "volume_cm3",
        )
    )
    lines = with_quantile_bucket(
        materialize(lines), "volume_cm3", VOLUME_SEGMENTS, "volume_segment"
    )
    binning = Binning.fit(lines, ["product_weight_g", "volume_cm3"], bins=96)
    effects = with_uplift(
        lines, "price", "is_treated", binning, trees=100, depth=6
    ).selectExpr(
        *LINE_KEY,
        "is_treated",
        "volume_segment",
        "if_treated AS price_if_treated",
        "if_control AS price_if_control",
        "uplift",
    )
    if output:
        output.write(
            "mean_uplift",
            effects.rollup("volume_segment").agg(F.avg("uplift").alias("uplift")),
        )
        output.write("histogram", histogram(effects, "uplift", 50))
    return effects
