"""Regular time series, stored as one row per series and period.

Events are aggregated to periods first, so a series' length is bounded by its date range regardless of event volume.
Windows partitioned by series are therefore safe, and any number of series can be processed in parallel.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mercastat.functions.arithmetic import add_all


def series_windows(
    period: str, by: Sequence[str] = ()
) -> tuple[WindowSpec, WindowSpec]:
    """Return a time-ordered window and an unbounded window over each series. Both share one sort."""
    window = Window.partitionBy(*by).orderBy(period)
    return window, window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def fill_calendar(
    totals_df: DataFrame,
    period: str,
    unit: str,
    by: Sequence[str] = (),
    span: tuple[str, str] | None = None,
    ahead: int = 0,
) -> DataFrame:
    """Add a row for each missing day, week or month of a series, with 0 in all value columns.

    The date range is ``span`` (first and last period) and defaults to each series' own first and last period.
    ``ahead`` future periods are appended with null values.
    """
    value_cols = totals_df.drop(period, *by).columns
    start, end = (F.lit(bound).cast("date") for bound in span or (None, None))
    if span and not by:
        totals_df = totals_df.unionByName(
            totals_df.sparkSession.range(0, 1, 1, 1).select(start.alias(period)), True
        )

    current = F.col(period)
    window = Window.partitionBy(*by).orderBy(period, *value_cols)
    intervals_df = totals_df.withColumns(
        {
            "_own": current,
            "_from": F.when(
                F.lag(current).over(window).isNull(), F.coalesce(start, current)
            ).otherwise(current),
            "_next": F.lead(current).over(window),
            "_last": F.coalesce(F.lead(current).over(window), end, current),
        }
    )
    periods = f"sequence(_from, coalesce(_next, date(_last + INTERVAL {ahead} {unit})), INTERVAL 1 {unit})"
    exploded_df = intervals_df.withColumn(period, F.explode(F.expr(periods))).where(
        ~current.eqNullSafe(F.col("_next"))
    )
    default = F.when(current <= F.col("_last"), 0)
    filled = [
        F.coalesce(F.when(current == F.col("_own"), F.col(name)), default).alias(name)
        for name in value_cols
    ]
    return exploded_df.select(*by, period, *filled)


def with_series_columns(
    series_df: DataFrame,
    period: str,
    by: Sequence[str],
    output_cols: Sequence[str],
    compute: Callable[[pd.DataFrame], Mapping[str, np.ndarray | float]],
) -> DataFrame:
    """Add numeric columns by applying ``compute`` to each time-ordered series. Columns it does not return are null."""

    def add_columns(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        return pdf.assign(**{**dict.fromkeys(output_cols, np.nan), **compute(pdf)})

    schema = StructType(
        [
            *series_df.schema.toNullable(),
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    return series_df.groupBy(*by).applyInPandas(add_columns, schema)


def with_growth(
    series_df: DataFrame,
    period: str,
    value: str,
    by: Sequence[str] = (),
    window_size: int = 3,
    periods_per_year: int = 12,
) -> DataFrame:
    """Add period-over-period ``growth`` and ``log_return``, the ``rolling_mean`` and the series' ``cagr``."""
    window, full_window = series_windows(period, by)
    ratio = F.try_divide(value, F.lag(value).over(window))
    total_ratio = F.try_divide(
        F.last(value).over(full_window), F.first(value).over(full_window)
    )
    cagr_exponent = F.try_divide(
        F.lit(periods_per_year), F.count("*").over(full_window) - 1
    )
    rolling_mean = F.avg(value).over(window.rowsBetween(1 - window_size, 0))
    metrics = {
        "growth": ratio - 1,
        "log_return": F.log(ratio),
        "rolling_mean": F.when(
            F.row_number().over(window) >= window_size, rolling_mean
        ),
        "cagr": F.nanvl(total_ratio**cagr_exponent, F.lit(None)) - 1,
    }
    return series_df.withColumns(metrics)


def with_decomposition(
    series_df: DataFrame, period: str, value: str, cycle: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add the classical additive decomposition: moving-average ``trend``, fixed ``seasonal`` and ``remainder``."""
    window, full_window = series_windows(period, by)
    half_width = cycle // 2
    weighted_sum = add_all(
        F.lead(value, offset).over(window) * (0.5 if 2 * abs(offset) == cycle else 1.0)
        for offset in range(-half_width, half_width + 1)
    )
    detrended = F.col(value) - F.col("trend")
    phase_means = [
        F.avg(F.when(F.col("_phase") == phase, detrended)).over(full_window)
        for phase in range(cycle)
    ]
    return (
        series_df.withColumns(
            {
                "trend": weighted_sum / cycle,
                "_phase": F.row_number().over(window) % cycle,
            }
        )
        .withColumn(
            "seasonal",
            F.array(*phase_means)[F.col("_phase")] - add_all(phase_means) / cycle,
        )
        .withColumn("remainder", detrended - F.col("seasonal"))
        .drop("_phase")
    )


def with_recent_flag(
    series_df: DataFrame, period: str, count: int, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Flag the last ``count`` periods of each series, e.g. as a forecast holdout set."""
    window, _ = series_windows(period, by)
    return series_df.withColumn(name, F.lead(period, count).over(window).isNull())
