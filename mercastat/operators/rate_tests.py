"""Confidence intervals, hypothesis tests and shrinkage for rates and contingency tables, computed from counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName
from mercastat.functions.distributions import (
    chi_square_p_value,
    normal_critical_value,
    normal_p_value,
)
from mercastat.functions.estimates import two_proportion_z
from mercastat.functions.exact_tails import fisher_p_value
from mercastat.operators.frames import join_summary, summarize


def with_wald_interval(
    counts_df: DataFrame, successes: str, n: str, confidence: float = 0.95
) -> DataFrame:
    """Add the ``rate`` and its unclipped Wald confidence interval ``ci_low``..``ci_high``."""
    rate = F.try_divide(successes, n)
    margin = normal_critical_value(confidence) * F.sqrt(
        F.try_divide(rate * (1 - rate), n)
    )
    return counts_df.withColumns(
        {"rate": rate, "ci_low": rate - margin, "ci_high": rate + margin}
    )


def with_two_proportion_test(
    counts_df: DataFrame,
    successes_a: ColumnOrName,
    n_a: ColumnOrName,
    successes_b: ColumnOrName,
    n_b: ColumnOrName,
) -> DataFrame:
    """Add the pooled ``z_stat`` of rate A minus rate B and its two-sided ``p_value``."""
    stats_df = counts_df.withColumn(
        "z_stat", two_proportion_z(successes_a, n_a, successes_b, n_b)
    )
    return stats_df.withColumn("p_value", normal_p_value("z_stat"))


def contingency_table(
    df: DataFrame,
    row: str,
    row_levels: Sequence,
    column: str,
    column_levels: Sequence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per combination of the given levels, with its ``observed`` count. Empty cells are included."""
    cells = [
        F.struct(
            F.lit(row_level).alias(row),
            F.lit(column_level).alias(column),
            F.count_if(
                (F.col(row) == row_level) & (F.col(column) == column_level)
            ).alias("observed"),
        )
        for row_level in row_levels
        for column_level in column_levels
    ]
    return summarize(df, by, cells=F.array(*cells)).select(*by, F.inline("cells"))


def with_chi_square_test(
    cells_df: DataFrame, row: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``expected``, ``row_percent``, ``chi2``, ``dof`` and ``chi2_p`` to a :func:`contingency_table`.

    Applies Yates' continuity correction to 2x2 tables. The test result is null if any row or column total is zero.
    """
    table_window, row_window, col_window = (
        Window.partitionBy(*by, *keys) for keys in ([], [row], [column])
    )
    observed = F.col("observed").cast("double")
    row_total = F.sum(observed).over(row_window)
    stats = {
        "expected": F.try_divide(
            row_total * F.sum(observed).over(col_window),
            F.sum(observed).over(table_window),
        ),
        "row_percent": F.try_divide(100 * observed, row_total),
        "dof": (F.count("*").over(row_window) - 1)
        * (F.count("*").over(col_window) - 1),
    }
    diff = F.greatest(
        F.abs(observed - F.col("expected"))
        - F.when(F.col("dof") == 1, 0.5).otherwise(0.0),
        F.lit(0.0),
    )
    chi2 = F.when(
        F.min("expected").over(table_window) > 0,
        F.sum(F.try_divide(diff**2, "expected")).over(table_window),
    )
    return (
        cells_df.withColumns(stats)
        .withColumn("chi2", chi2)
        .withColumn("chi2_p", chi_square_p_value("chi2", "dof"))
    )


def with_fisher_test(
    cells_df: DataFrame, row: str, outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``odds_ratio`` and the exact ``fisher_p`` to a 2x2 table whose columns are a boolean outcome.

    The ratio is the odds of the outcome in the lower level of ``row`` divided by the odds in the higher level.
    """
    table_window = Window.partitionBy(*by).orderBy(row, F.desc(outcome))
    table_window = table_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    a, b, c, d = (F.col("_counts")[index] for index in range(4))
    return (
        cells_df.withColumn("_counts", F.collect_list("observed").over(table_window))
        .withColumn(
            "odds_ratio", F.try_divide(a.cast("double") * d, b.cast("double") * c)
        )
        .withColumn("fisher_p", fisher_p_value(a, b, c, d))
        .drop("_counts")
    )


def with_shrunk_rate(
    counts_df: DataFrame, successes: str, n: str, prior_weight: float = 10.0
) -> DataFrame:
    """Shrink each row's rate toward the global rate using a beta prior of ``prior_weight`` pseudo-observations.

    Adds ``raw_rate``, ``global_rate``, ``posterior_alpha``, ``posterior_beta`` and ``shrunk_rate``.
    """
    raw_rates_df = counts_df.withColumn("raw_rate", F.try_divide(successes, n))
    rates_df = join_summary(
        raw_rates_df,
        summarize(counts_df, global_rate=F.try_divide(F.sum(successes), F.sum(n))),
    )
    alpha = F.col(successes) + prior_weight * F.col("global_rate")
    beta = F.col(n) - F.col(successes) + prior_weight * (1 - F.col("global_rate"))
    return rates_df.withColumns(
        {
            "posterior_alpha": alpha,
            "posterior_beta": beta,
            "shrunk_rate": alpha / (alpha + beta),
        }
    )
