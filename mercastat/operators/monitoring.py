"""Control charts and drift tests, shared by the batch and streaming jobs so that both produce the same results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import sum_or_zero
from mercastat.functions.distributions import kolmogorov_p_value
from mercastat.operators.frames import summarize
from mercastat.operators.ordering import partition_by_range, cumulative_sum_over_ranges
from mercastat.operators.series import series_windows


def cusum_chart(
    series: DataFrame,
    period: str,
    value: str,
    is_baseline: Column,
    by: Sequence[str] = (),
    allowance: float = 0.5,
    limit: float = 3.0,
) -> DataFrame:
    """Compute an upper one-sided CUSUM chart that starts at 0 and does not reset after an alarm.

    Adds ``baseline_mean``, ``baseline_sd``, ``cusum``, ``is_alarm`` and ``is_change_point``, which marks the first
    alarm. ``allowance`` and ``limit`` are in baseline standard deviations. A running sum floored at 0 equals the
    unconstrained running sum minus its running minimum, so two window functions replace the recursion.
    """
    running_window, full_window = series_windows(period, by)
    baseline = F.when(is_baseline, F.col(value))
    excess = F.col(value) - F.col("baseline_mean") - allowance * F.col("baseline_sd")
    return (
        series.withColumns(
            {
                "baseline_mean": F.avg(baseline).over(full_window),
                "baseline_sd": F.std(baseline).over(full_window),
            }
        )
        .withColumn(
            "_step",
            F.when(F.row_number().over(running_window) > 1, excess).otherwise(0.0),
        )
        .withColumn("_free", F.sum("_step").over(running_window))
        .withColumn("cusum", F.col("_free") - F.min("_free").over(running_window))
        .withColumn("is_alarm", F.col("cusum") > limit * F.col("baseline_sd"))
        .withColumn(
            "is_change_point",
            F.col("is_alarm") & (F.count_if("is_alarm").over(running_window) == 1),
        )
        .drop("_step", "_free")
    )


def ewma_chart(
    series: DataFrame,
    period: str,
    value: str,
    by: Sequence[str] = (),
    span: int = 10,
    baseline_rows: int = 20,
    limit: float = 3.0,
) -> DataFrame:
    """Compute the EWMA of a quality metric and set ``is_alarm`` when it falls below the lower control limit.

    Adds ``ewma``, plus ``center``, ``lower_limit`` and ``upper_limit`` estimated from the first ``baseline_rows`` rows.
    """
    running_window, full_window = series_windows(period, by)
    decay = (span - 1) / (span + 1)
    # Rows older than this have weights below double precision.
    lookback_rows = math.ceil(math.log(1e-18) / math.log(decay))
    weighted_sum = F.aggregate("_recent", F.lit(0.0), lambda acc, x: acc * decay + x)
    baseline = F.when(F.col("_row") <= baseline_rows, F.col(value))
    center = F.avg(baseline).over(full_window)
    margin = limit * F.std(baseline).over(full_window)
    recent_values = F.collect_list(value).over(
        running_window.rowsBetween(-lookback_rows, 0)
    )
    return (
        series.withColumns(
            {"_recent": recent_values, "_row": F.row_number().over(running_window)}
        )
        .withColumn(
            "ewma",
            F.try_divide(
                weighted_sum * (1 - decay), 1 - F.lit(decay) ** F.size("_recent")
            ),
        )
        .withColumns(
            {
                "center": center,
                "lower_limit": center - margin,
                "upper_limit": center + margin,
            }
        )
        .withColumn("is_alarm", F.expr("coalesce(ewma < lower_limit - 1e-12, false)"))
        .drop("_recent", "_row")
    )


def drift_tests(
    counts: DataFrame, period: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test of each period against a baseline.

    ``counts`` has a frequency ``n`` per ``value`` and period; rows with a null period form the baseline. Returns
    ``n_baseline``, ``n_current``, the exact ``ks_stat``, the asymptotic ``p_value`` and ``is_drift``.

    The largest difference between the empirical CDFs occurs at or just below one of the period's own values, so the
    baseline CDF is computed once and evaluated at those values instead of being replicated for each period.
    """
    is_baseline = F.col(period).isNull()
    value_counts = summarize(
        summarize(counts, [*by, "value", period], n=F.sum("n")),
        [*by, "value"],
        base=sum_or_zero(F.when(is_baseline, F.col("n"))),
        periods=F.collect_list(F.when(~is_baseline, F.struct(period, "n"))),
    )
    baseline = cumulative_sum_over_ranges(
        partition_by_range(value_counts, [*by, "value"]), ["value"], ["base"], by
    )
    cum_counts = cumulative_sum_over_ranges(
        baseline.select("*", F.inline("periods")).drop("periods"),
        ["value"],
        ["n"],
        [*by, period],
    )
    cdf_diff_at = "abs(n_cum / n_total - try_divide(base_cum, base_total))"
    cdf_diff_below = (
        "abs((n_cum - n) / n_total - try_divide(base_cum - base, base_total))"
    )
    ks_stats = summarize(
        cum_counts,
        [*by, period],
        n_baseline=F.max("base_total"),
        n_current=F.max("n_total"),
        ks_stat=F.expr(f"max(greatest({cdf_diff_at}, {cdf_diff_below}))"),
    )
    scaled = ks_stats.withColumn(
        "p_value",
        F.expr("ks_stat * sqrt(n_baseline / (n_baseline + n_current) * n_current)"),
    )
    return scaled.withColumn("p_value", kolmogorov_p_value("p_value")).withColumn(
        "is_drift", F.col("p_value") < alpha
    )


def with_retraining_policy(
    series: DataFrame,
    period: str,
    metric: str,
    threshold: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``action`` (retrain or monitor) and the active model ``version``: v1.0 plus 0.1 per earlier retrain."""
    running_window, _ = series_windows(period, by)
    needs_retraining = F.col(metric) < threshold
    version_tenths = 10 + F.count_if(needs_retraining).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    version = F.format_string(
        "v%d.%d", F.floor(version_tenths / 10), version_tenths % 10
    )
    return series.withColumns(
        {
            "action": F.when(needs_retraining, "retrain").otherwise("monitor"),
            "version": version,
        }
    )
