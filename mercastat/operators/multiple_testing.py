"""P-value corrections for multiple hypothesis testing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import clip
from mercastat.operators.ordering import (
    cumulative_min_over_ranges,
    partition_by_range,
    cumulative_sum_over_ranges,
)

# Conventional significance level.
ALPHA = 0.05


def with_adjusted_p_values(
    tests: DataFrame, key: str, p_value: str = "p_value", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``bonferroni_p`` and the Benjamini-Hochberg ``fdr_p`` to a DataFrame with one test per ``key``.

    Rows with a null p-value do not count as tests. Ranking is distributed, so this scales to one test per seller or
    product. Tied p-values get equal adjustments, because the first of them sets the running minimum for the rest.
    """
    p = F.col(p_value)
    order_by = [p.desc(), F.col(key)]
    partitioned = partition_by_range(
        tests.withColumn("_tested", p.isNotNull().cast("long")), [*by, *order_by]
    )
    cum_counts = cumulative_sum_over_ranges(partitioned, order_by, ["_tested"], by)
    rank = F.col("_tested_total") - F.col("_tested_cum") + 1
    scaled = cum_counts.withColumn("_scaled", p * (F.col("_tested_total") / rank))
    return cumulative_min_over_ranges(scaled, order_by, ["_scaled"], by).select(
        *tests.columns,
        clip(p * F.col("_tested_total"), 0.0, 1.0).alias("bonferroni_p"),
        F.when(p.isNotNull(), clip("_scaled_cum", 0.0, 1.0)).alias("fdr_p"),
    )
