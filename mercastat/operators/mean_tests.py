"""Confidence intervals and location tests for a metric. Rows are first aggregated to moments or rank sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import sum_or_zero
from mercastat.functions.distributions import (
    f_p_value,
    normal_p_value,
    t_critical,
    t_p_value,
)
from mercastat.functions.estimates import sample_variance
from mercastat.functions.exact_tails import (
    studentized_range_critical,
    studentized_range_p_value,
)
from mercastat.operators.frames import summarize
from mercastat.operators.ordering import running_totals
from mercastat.operators.quantiles import quantile_at


def group_moments(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``mean`` and sample ``variance`` of the non-null values in each group."""
    return summarize(
        df, by, n=F.count(column), mean=F.avg(column), variance=sample_variance(column)
    )


def mean_interval(
    df: DataFrame, column: str, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Return ``n``, the mean as ``estimate``, and its t confidence interval as ``ci_low`` and ``ci_high``."""
    margin = t_critical(F.col("n") - 1, confidence) * F.sqrt(
        F.try_divide("variance", "n")
    )
    moments = group_moments(df, column, by).withColumn("margin", margin)
    return moments.selectExpr(
        *by,
        "n",
        "mean AS estimate",
        "mean - margin AS ci_low",
        "mean + margin AS ci_high",
    )


def with_one_sample_test(
    moments: DataFrame, expected_mean: Column | float
) -> DataFrame:
    """Add ``t_stat`` and the two-sided ``p_value`` against ``expected_mean`` to the output of :func:`group_moments`."""
    t_stat = F.try_divide(
        F.col("mean") - expected_mean, F.sqrt(F.try_divide("variance", "n"))
    )
    return moments.withColumn("t_stat", t_stat).withColumn(
        "p_value", t_p_value("t_stat", F.col("n") - 1)
    )


def welch_test(
    df: DataFrame, column: str, in_a: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on mean A minus mean B. ``in_a`` is true for group A, false for B and null for neither.

    Returns ``n``, ``mean`` and ``var`` with suffixes ``_a`` and ``_b``, then ``t_stat``, ``dof`` and ``p_value``.
    """
    moments = {}
    for side, value in (
        ("a", F.when(in_a, F.col(column))),
        ("b", F.when(~in_a, F.col(column))),
    ):
        moments |= {
            f"n_{side}": F.count(value),
            f"mean_{side}": F.avg(value),
            f"var_{side}": sample_variance(value),
        }
    squared_se_a = F.try_divide("var_a", "n_a")
    squared_se_b = F.try_divide("var_b", "n_b")
    dof_denominator = F.try_divide(squared_se_a**2, F.col("n_a") - 1) + F.try_divide(
        squared_se_b**2, F.col("n_b") - 1
    )
    return (
        summarize(df, by, **moments)
        .withColumn(
            "t_stat",
            F.try_divide(
                F.col("mean_a") - F.col("mean_b"), F.sqrt(squared_se_a + squared_se_b)
            ),
        )
        .withColumn(
            "dof", F.try_divide((squared_se_a + squared_se_b) ** 2, dof_denominator)
        )
        .withColumn("p_value", t_p_value("t_stat", "dof"))
    )


def mann_whitney(
    df: DataFrame, column: str, in_a: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test with tie and continuity correction.

    ``in_a`` is true for group A, false for B and null for neither. Returns ``n`` and ``median`` with suffixes ``_a``
    and ``_b``, then A's ``u_stat``, ``z_stat`` and ``p_value``.
    """
    values = df.select(*by, F.col(column).alias("value"), in_a.alias("in_a")).dropna(
        subset=["value", "in_a"]
    )
    counts = summarize(
        values, [*by, "value"], a=F.count_if("in_a"), b=F.count_if(~F.col("in_a"))
    )
    tie_count = (F.col("a") + F.col("b")).cast("double")
    rank_stats = summarize(
        running_totals(counts, ["value"], ["a", "b"], by),
        by,
        n_a=sum_or_zero("a"),
        n_b=sum_or_zero("b"),
        median_a=quantile_at(0.5, "a"),
        median_b=quantile_at(0.5, "b"),
        wins=F.sum(F.col("a") * (F.col("b_cum") - F.col("b") / 2)),
        tied_cubes=F.sum(tie_count**3),
    )
    num_pairs = F.col("n_a").cast("double") * F.col("n_b")
    n = (F.col("n_a") + F.col("n_b")).cast("double")
    u_stddev = F.sqrt(
        num_pairs / 12 * F.try_divide(n**3 - F.col("tied_cubes"), n * (n - 1))
    )
    z_stat = F.try_divide(F.abs(F.col("wins") - num_pairs / 2) - 0.5, u_stddev)
    tests = rank_stats.withColumns(
        {"u_stat": F.coalesce("wins", F.lit(0.0)), "z_stat": z_stat}
    ).drop("wins", "tied_cubes")
    return tests.withColumn(
        "p_value", F.when(F.col("z_stat") < 0, 1.0).otherwise(normal_p_value("z_stat"))
    )


def one_way_anova(
    df: DataFrame, column: str, factor: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether the levels of a low-cardinality ``factor`` have equal means.

    Returns ``f_stat``, ``p_value``, ``n_levels``, ``dof_within``, ``mean_square_within`` and the sorted ``levels``
    with their sizes and means.
    """
    levels = group_moments(df.dropna(subset=[column, factor]), column, [*by, factor])
    n = F.col("n")
    mean = F.col("mean")
    group_window = Window.partitionBy(*by)
    levels = levels.withColumn(
        "grand_mean", F.sum(n * mean).over(group_window) / F.sum(n).over(group_window)
    )
    dof_within = F.sum(n - 1)
    mean_square_within = F.try_divide(F.sum((n - 1) * F.col("variance")), dof_within)
    mean_square_between = F.try_divide(
        F.sum(n * (mean - F.col("grand_mean")) ** 2), F.count("*") - 1
    )
    return summarize(
        levels,
        by,
        levels=F.array_sort(
            F.collect_list(F.struct(F.col(factor).alias("level"), "n", "mean"))
        ),
        n_levels=F.count("*"),
        dof_within=dof_within,
        mean_square_within=mean_square_within,
        f_stat=F.try_divide(mean_square_between, mean_square_within),
    ).withColumn("p_value", f_p_value("f_stat", F.col("n_levels") - 1, "dof_within"))


def tukey_pairs(anova: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Expand the output of :func:`one_way_anova` to one Tukey-Kramer comparison per pair of levels.

    Adds the levels and their sizes, ``mean_diff`` (b minus a), ``std_error``, ``adjusted_p``, the half-width
    ``margin`` of the simultaneous confidence interval, and ``reject``.
    """
    pairs = (
        anova.withColumn(
            "critical", studentized_range_critical("n_levels", "dof_within", confidence)
        )
        .select("*", F.posexplode("levels").alias("index", "a"))
        .withColumn(
            "b", F.explode(F.slice("levels", F.col("index") + 2, F.size("levels")))
        )
        .selectExpr(
            *anova.drop("levels").columns,
            "a.level AS level_a",
            "b.level AS level_b",
            "a.n AS n_a",
            "b.n AS n_b",
            "b.mean - a.mean AS mean_diff",
            "sqrt(mean_square_within / 2 * (1 / a.n + 1 / b.n)) AS std_error",
            "critical",
        )
    )
    q_stat = F.try_divide(F.abs("mean_diff"), "std_error")
    return (
        pairs.withColumn(
            "adjusted_p", studentized_range_p_value(q_stat, "n_levels", "dof_within")
        )
        .withColumn("margin", F.col("critical") * F.col("std_error"))
        .withColumn("reject", F.abs("mean_diff") > F.col("margin"))
        .drop("critical")
    )
