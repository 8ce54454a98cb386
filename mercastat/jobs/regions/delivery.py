"""Delivery time and shipping distance analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.dates import SECONDS_PER_DAY, seconds_between
from mercastat.functions.estimates import trend_line
from mercastat.functions.geo import great_circle_km
from mercastat.jobs import job
from mercastat.operators.density import hexagon_counts, kernel_density
from mercastat.operators.describe import box_summary
from mercastat.operators.frames import join_summary, summarize
from mercastat.operators.joins import look_up
from mercastat.operators.quantiles import QUARTILES, quantiles
from mercastat.operators.survival import kaplan_meier, median_survival
from mercastat.plans.marketplace import Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

STATE = "customer_state"
COMPARED_STATES = ["SP", "RJ", "AM"]


@job
def delivery_box_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per state for delivery times up to 60 days."""
    orders = (
        Marketplace(spark, data_dir).customer_orders().filter("days > 0 AND days <= 60")
    )
    # Whole seconds keep the Tukey fences exact, so rounding cannot turn a boundary value into an outlier.
    durations = orders.withColumn(
        "seconds", seconds_between("purchased_at", "delivered_at")
    )
    stats_in_days = [
        f"{name} / {SECONDS_PER_DAY} AS {name}"
        for name in (*QUARTILES, "whisker_low", "whisker_high")
    ]
    return box_summary(durations, "seconds", [STATE]).selectExpr(
        STATE, "n AS n_orders", *stats_in_days, "n_below", "n_above"
    )


@job
def delivery_survival_by_state(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of time to delivery in SP, RJ and AM, for durations up to 100 days.

    Undelivered orders are right-censored at the latest purchase timestamp; dropping them would understate delivery
    times in slow states. Also writes the cumulative ``delivered_share``.
    """
    orders = Marketplace(spark, data_dir).customer_orders()
    duration_col = "duration_seconds"
    eligible_orders = orders.filter(
        (F.col("order_status") != "canceled") & F.col(STATE).isin(COMPARED_STATES)
    )
    durations = join_summary(
        eligible_orders, summarize(orders, cutoff=F.max("purchased_at"))
    ).select(
        STATE,
        seconds_between("purchased_at", F.coalesce("delivered_at", "cutoff")).alias(
            duration_col
        ),
        F.isnotnull("delivered_at").alias("is_delivered"),
    )
    valid_durations = durations.filter(
        F.col(duration_col).between(1, 100 * SECONDS_PER_DAY)
    )
    curves = materialize(
        kaplan_meier(valid_durations, duration_col, "is_delivered", [STATE])
    )
    if output:
        shares = curves.selectExpr(
            STATE,
            f"{duration_col} / {SECONDS_PER_DAY} AS days",
            "1 - survival AS delivered_share",
        )
        output.write("delivered_share", shares)
    medians = summarize(
        curves, [STATE], median_days=median_survival(duration_col) / SECONDS_PER_DAY
    )
    return curves.join(F.broadcast(medians), STATE)


@job
def shipping_distance_analysis(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare shipping distances of late and on-time orders, and estimate the freight cost per kilometer.

    Also writes ``order_distances``, ``freight_hexagons`` (distance-freight hexbins) and each group's ``distance_density``.
    """
    orders = materialize(
        _compute_order_distances(Marketplace(spark, data_dir)).filter(
            "km < 4000 AND freight < 200"
        )
    )
    if output:
        output.write("order_distances", orders)
        output.write(
            "freight_hexagons", hexagon_counts(orders, "km", "freight", width=40)
        )
        output.write("distance_density", kernel_density(orders, "km", by=["is_late"]))
    distance_stats = summarize(
        orders, ["is_late"], n_orders=F.count("*"), mean_km=F.avg("km")
    )
    distance_stats = distance_stats.join(
        quantiles(orders, "km", {"median_km": 0.5}, ["is_late"]), "is_late"
    )
    return join_summary(
        distance_stats, summarize(orders, line=trend_line("freight", "km"))
    ).selectExpr(
        "is_late",
        "n_orders",
        "median_km",
        "mean_km",
        "line.slope AS freight_per_km",
        "line.intercept AS base_freight",
    )


def _compute_order_distances(marketplace: Marketplace) -> DataFrame:
    """Return delivered orders with the great-circle distance between seller and customer zip code prefix centroids."""
    by_prefix = marketplace.table("geolocation").groupBy("geolocation_zip_code_prefix")
    centroids = materialize(by_prefix.avg("geolocation_lat", "geolocation_lng"))
    orders = (
        marketplace.customer_orders()
        .dropna(subset="delivered_at")
        .join(marketplace.line_totals(), "order_id")
    )
    orders = marketplace.look_up(orders, "sellers", ["order_id"])
    for role in ("seller", "customer"):
        join_key = f"{role}_zip_code_prefix"
        orders = look_up(
            orders,
            centroids.toDF(join_key, f"{role}_lat", f"{role}_lng"),
            [join_key],
            ["order_id"],
        )
    distance_km = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return orders.select("order_id", distance_km.alias("km"), "freight", "is_late")
