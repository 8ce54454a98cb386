"""Customer metrics from a table of purchases: cohorts, RFM and time to second purchase.

Purchases are reduced per customer on the map side, so skewed customer keys are not a problem.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import money_sum
from mercastat.functions.dates import month_start
from mercastat.operators.frames import join_summary, summarize
from mercastat.session import materialize

COHORT_KEY = ["cohort_month", "month_index"]

# 2^14 registers give a sketch a standard error of 0.8%.
_SKETCH_BITS = 14

_EPOCH_DATE = date(2000, 1, 1)
_MAX_MONTHS = 12 * 9999


def _aggregate_person_months(
    purchases: DataFrame, customer: str, time: str, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per customer and active month, using the customer's first month as the cohort."""
    months = summarize(
        purchases.dropna(subset=time),
        [customer, month_start(time).alias("month")],
        **aggregates,
    )
    with_cohort = months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(customer))
    )
    return with_cohort.withColumn(
        "month_index", F.months_between("month", "cohort_month").cast("int")
    )


def cohort_value(
    purchases: DataFrame, customer: str, time: str, amount: str
) -> DataFrame:
    """Compute ``active_people`` and ``revenue`` per cohort and month, and normalize both by ``cohort_size``.

    The normalized metrics are ``retention_percent`` and ``cumulative_ltv``, a running total up to that month.
    """
    months = _aggregate_person_months(
        purchases, customer, time, amount=money_sum(amount)
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_index")
    cohort_size = F.first("active_people").over(cohort_window)
    return summarize(
        months, COHORT_KEY, active_people=F.count("*"), revenue=money_sum("amount")
    ).select(
        *COHORT_KEY,
        "active_people",
        cohort_size.alias("cohort_size"),
        (100 * F.col("active_people") / cohort_size).alias("retention_percent"),
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_size).alias("cumulative_ltv"),
    )


def cohort_sketches(purchases: DataFrame, customer: str, time: str) -> DataFrame:
    """Compute exact ``n_orders``, a HyperLogLog ``sketch`` of customers, and two estimates per cohort and month.

    ``active_people`` counts customers who bought in that month, ``returned_people`` in any month from index 1 up to it.
    Stored sketches can be merged to count distinct customers over any cohorts and months without rereading purchases.
    """
    # A histogram with one bin per month is exact, so a single aggregation by customer yields both cohort and activity.
    month = F.months_between(month_start(time), F.lit(_EPOCH_DATE))
    customers = summarize(
        purchases.dropna(subset=time),
        [customer],
        months=F.histogram_numeric(month, F.lit(_MAX_MONTHS)),
    )
    months = customers.selectExpr(
        customer, "int(rint(array_min(months.x))) AS first", "inline(months)"
    ).select(
        customer,
        F.add_months(F.lit(_EPOCH_DATE), F.col("first")).alias("cohort_month"),
        F.expr("int(rint(x)) - first AS month_index"),
        F.expr("bigint(y) AS n"),
    )
    cohort_stats = summarize(
        months,
        COHORT_KEY,
        n_orders=F.sum("n"),
        sketch=F.hll_sketch_agg(customer, _SKETCH_BITS),
    )
    retention_window = Window.partitionBy(
        "cohort_month", F.col("month_index") > 0
    ).orderBy("month_index")

    def estimate_distinct(sketch: str) -> Column:
        # A merged sketch is estimated from its registers alone, which do not depend on insertion order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return cohort_stats.withColumn(
        "returned", F.hll_union_agg("sketch").over(retention_window)
    ).select(
        *cohort_stats.columns,
        estimate_distinct("sketch").alias("active_people"),
        F.when(F.col("month_index") > 0, estimate_distinct("returned"))
        .otherwise(0)
        .alias("returned_people"),
    )


def cohort_matrix(cohort_stats: DataFrame, value: str) -> DataFrame:
    """Pivot to one row per cohort and one column per month index; months without purchases are null."""
    return cohort_stats.groupBy("cohort_month").pivot("month_index").agg(F.first(value))


def recency_frequency_monetary(
    purchases: DataFrame, customer: str, time: str, amount: str
) -> DataFrame:
    """Compute ``recency``, ``frequency`` and ``monetary`` per customer.

    Recency is measured in days, up to the day after the latest purchase in the dataset.
    """
    customers = summarize(
        purchases.dropna(subset=time),
        [customer],
        last_day=F.max(F.to_date(time)),
        frequency=F.count("*"),
        monetary=money_sum(amount),
    )
    customers = materialize(customers)
    with_today = join_summary(
        customers, summarize(customers, today=F.date_add(F.max("last_day"), 1))
    )
    return with_today.select(
        customer,
        F.datediff("today", "last_day").alias("recency"),
        "frequency",
        "monetary",
    )


def time_to_second_purchase(
    purchases: DataFrame, customer: str, time: str, key: str
) -> DataFrame:
    """Return each customer's first purchase ``key``, ``duration_days`` and whether they bought again (``is_event``).

    Customers without a second purchase are censored at the dataset's latest purchase date. Durations of 0 are dropped.
    """
    valid_df = materialize(purchases.select(customer, time, key).dropna(subset=time))
    # Spark pushes the rank limit below the shuffle, so at most two rows per customer and task are shuffled.
    ranked = valid_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(customer).orderBy(time, key))
    )
    customers = summarize(
        ranked.filter("rank <= 2"),
        [customer],
        **{key: F.min_by(key, "rank")},
        first_day=F.to_date(F.min(time)),
        second_day=F.to_date(F.max(F.when(F.col("rank") == 2, F.col(time)))),
    )
    durations = join_summary(
        customers, summarize(valid_df, last_day=F.to_date(F.max(time)))
    ).selectExpr(
        customer,
        key,
        "datediff(coalesce(second_day, last_day), first_day) AS duration_days",
        "second_day IS NOT NULL AS is_event",
    )
    return durations.filter("duration_days > 0")
