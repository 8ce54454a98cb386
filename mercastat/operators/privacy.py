"""Differentially private group means using the Laplace mechanism. Group sizes are treated as public."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import clip, explode_range
from mercastat.functions.randomness import keyed_laplace_noise
from mercastat.operators.frames import summarize
from mercastat.session import materialize


def private_means(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    bounds: tuple[float, float],
    epsilon: float,
    secret: str | None = None,
) -> DataFrame:
    """Return per-group ``n``, ``true_mean`` of clipped values, ``sensitivity``, ``noise_scale`` and ``private_mean``.

    Only ``private_mean`` may be published. Reproducible noise gives no privacy, so by default each call generates a new
    secret and spends another ``epsilon`` of privacy budget. The result is materialized and does not retain the secret.
    """
    low, high = bounds
    means_df = summarize(
        df.dropna(subset=column),
        by,
        n=F.count("*"),
        true_mean=F.avg(clip(column, low, high)),
    )
    noise = F.col("noise_scale") * keyed_laplace_noise(
        secret or secrets.token_hex(32), *by
    )
    return materialize(
        means_df.withColumn("sensitivity", (high - low) / F.col("n"))
        .withColumn("noise_scale", F.col("sensitivity") / epsilon)
        .withColumn("private_mean", F.col("true_mean") + noise)
    )


def privacy_error_curve(
    means: DataFrame, by: Sequence[str], epsilons: Sequence[float], draws: int = 100
) -> DataFrame:
    """Estimate ``mean_abs_error`` per ``epsilon`` for each group of :func:`private_means` by simulating the noise."""
    trials = means.withColumn("epsilon", F.explode(F.lit(list(epsilons)))).withColumn(
        "draw", explode_range(1, draws)
    )
    error = (
        F.abs(keyed_laplace_noise("trial", *by, "epsilon", "draw"))
        * F.col("sensitivity")
        / F.col("epsilon")
    )
    return summarize(trials, [*by, "epsilon"], mean_abs_error=F.avg(error))
