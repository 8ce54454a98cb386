"""Synthetic control analysis of a campaign launched in a single state at the start of 2018."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import money_sum
from mercastat.functions.dates import month_start, within_days
from mercastat.functions.vectors import array_mean
from mercastat.jobs import job
from mercastat.operators.frames import join_summary, summarize
from mercastat.operators.series import fill_calendar
from mercastat.operators.synthetic_control import collect_series, with_synthetic_control
from mercastat.plans.marketplace import STABLE_DATE_RANGE, Marketplace
from mercastat.session import materialize
from mercastat.sources.output import JobOutput

STATE = "customer_state"
MONTH = "month_start"
CAMPAIGN_STATE = "SP"
DONOR_STATES = ["RJ", "MG", "RS", "PR", "SC"]

# Scale the campaign state's revenue down to the donors' range, since a weighted mean cannot extrapolate beyond it.
CAMPAIGN_SCALE = 0.3

MONTH_SPAN = ("2017-01-01", "2018-08-01")
MONTHS_BEFORE = 12
MONTHS_AFTER = 8


def _build_revenue_panel(marketplace: Marketplace) -> DataFrame:
    orders = marketplace.customer_orders().filter(
        within_days("purchased_at", *STABLE_DATE_RANGE)
    )
    paid_orders = orders.join(marketplace.order_values(), "order_id")
    monthly_revenue = summarize(
        paid_orders,
        [STATE, month_start("purchased_at").alias(MONTH)],
        revenue=money_sum("value"),
    )
    return materialize(
        fill_calendar(monthly_revenue, MONTH, "month", [STATE], MONTH_SPAN)
    )


@job
def state_synthetic_control(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Compare the campaign state's monthly revenue with a synthetic control built from five donor states.

    Donor weights are fitted on the pre-campaign period. Also writes ``revenue_panel``, the revenue by state and month.
    """
    panel = _build_revenue_panel(Marketplace(spark, data_dir))
    if output:
        output.write("revenue_panel", panel)

    def get_revenue_series(state: str) -> Column:
        zero_series = F.array_repeat(F.lit(0.0), MONTHS_BEFORE + MONTHS_AFTER)
        return F.coalesce(
            F.max(F.when(F.col(STATE) == state, F.col("path"))), zero_series
        )

    series = summarize(
        summarize(panel, [STATE], path=collect_series(MONTH, "revenue")),
        scaled=F.transform(
            get_revenue_series(CAMPAIGN_STATE), lambda revenue: CAMPAIGN_SCALE * revenue
        ),
        donors=F.array(*map(get_revenue_series, DONOR_STATES)),
    )
    synthetic_control = with_synthetic_control(
        series, "scaled", "donors", MONTHS_BEFORE
    )
    return synthetic_control.select(
        "*", F.posexplode("scaled").alias("index", "actual")
    ).selectExpr(
        f"add_months(DATE '{MONTH_SPAN[0]}', index) AS {MONTH}",
        f"index >= {MONTHS_BEFORE} AS is_after",
        "actual",
        "synthetic[index] AS synthetic",
        "actual - synthetic[index] AS gap",
        *(
            f"weights[{index}] AS weight_{state.lower()}"
            for index, state in enumerate(DONOR_STATES)
        ),
    )


@job
def state_placebo_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run placebo tests by fitting a synthetic control for every state.

    A campaign effect is supported only if the campaign state diverges unusually far from its synthetic control.
    Revenue is indexed to each state's 2017 mean, and its donors are the five largest other untreated states.
    """
    is_pre_period = F.months_between(MONTH, F.lit(MONTH_SPAN[0])) < MONTHS_BEFORE
    states = summarize(
        _build_revenue_panel(Marketplace(spark, data_dir)),
        [STATE],
        revenues=collect_series(MONTH, "revenue"),
        level=money_sum(F.when(is_pre_period, F.col("revenue"))) / MONTHS_BEFORE,
    )
    states = states.filter("level > 0").withColumn(
        "path", F.expr("transform(revenues, revenue -> revenue / level)")
    )
    top_donors = (
        states.filter(F.col(STATE) != CAMPAIGN_STATE)
        .orderBy(F.desc("level"), STATE)
        .limit(len(DONOR_STATES) + 1)
    )
    donor_pool = summarize(
        top_donors,
        pool=F.sort_array(F.collect_list(F.struct(-F.col("level"), STATE, "path"))),
    )
    donors = F.slice(
        F.filter("pool", lambda donor: donor[STATE] != F.col(STATE)),
        1,
        len(DONOR_STATES),
    )
    units = join_summary(states, donor_pool).select(
        STATE, "path", donors[STATE].alias("donors"), donors["path"].alias("paths")
    )

    pre_period = (1, MONTHS_BEFORE)
    post_period = (MONTHS_BEFORE + 1, MONTHS_AFTER)
    squared_errors = F.zip_with(
        "path", "synthetic", lambda actual, synthetic: (actual - synthetic) ** 2
    )
    rmse_before, rmse_after = (
        F.sqrt(array_mean(F.slice(squared_errors, *period)))
        for period in (pre_period, post_period)
    )
    return with_synthetic_control(units, "path", "paths", MONTHS_BEFORE).select(
        STATE,
        "donors",
        "weights",
        rmse_before.alias("rmse_before"),
        rmse_after.alias("rmse_after"),
        F.when(rmse_before > 1e-12, F.try_divide(rmse_after, rmse_before)).alias(
            "rmse_ratio"
        ),
        array_mean(F.slice("path", *post_period)).alias("mean_index"),
        array_mean(F.slice("synthetic", *post_period)).alias("mean_synthetic"),
    )
