"""Survival analysis with right censoring: Kaplan-Meier curves and Cox proportional hazards models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range, linear_combination
from mercastat.functions.distributions import normal_critical_value
from mercastat.operators.frames import (
    collect_single_row,
    create_small_dataframe,
    summarize,
    with_parameters,
)
from mercastat.operators.glm import with_ratio_interval
from mercastat.operators.moments import table_moments
from mercastat.operators.newton import Evaluation, maximize
from mercastat.operators.ordering import partition_by_range, cumulative_sum_over_ranges

_TERMS_PER_TASK = 1_000_000


def kaplan_meier(
    df: DataFrame,
    duration: str,
    event: str,
    by: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``at_risk``, ``n_events``, ``n_censored``, ``survival``, ``ci_low`` and ``ci_high`` per distinct duration.

    The confidence interval uses the log(-log) transform with Greenwood's variance and is null where survival is 0 or 1.
    """
    counts_df = summarize(
        df, [*by, duration], n=F.count("*"), n_events=F.count_if(event)
    )
    risk_sets_df = cumulative_sum_over_ranges(
        partition_by_range(counts_df, [*by, duration]), [duration], ["n"], by
    ).selectExpr(
        "*",
        "n_total - n_cum + n AS at_risk",
        "log1p(-n_events / at_risk) AS log_survival",
        "try_divide(n_events / at_risk, at_risk - n_events) AS variance",
    )
    has_survivors = F.col("n_events") < F.col("at_risk")
    log_survival = F.col("log_survival_cum")
    ci_factor = F.exp(
        normal_critical_value(confidence)
        * F.try_divide(F.sqrt("variance_cum"), -log_survival)
    )
    return cumulative_sum_over_ranges(
        risk_sets_df, [duration], ["log_survival", "variance"], by
    ).select(
        *by,
        duration,
        "at_risk",
        "n_events",
        (F.col("n") - F.col("n_events")).alias("n_censored"),
        F.when(has_survivors, F.exp(log_survival)).otherwise(0.0).alias("survival"),
        F.when(has_survivors, F.exp(log_survival * ci_factor)).alias("ci_low"),
        F.when(has_survivors, F.exp(log_survival / ci_factor)).alias("ci_high"),
    )


def median_survival(duration: str) -> Column:
    """Aggregate a Kaplan-Meier curve to its median survival time, the shortest duration with survival <= 0.5."""
    return F.min(F.when(F.col("survival") <= 0.5 + 1e-10, F.col(duration)))


@dataclass(frozen=True)
class CoxFit:
    """A fitted Cox model. Coefficients are NaN if the partial likelihood has no finite maximum."""

    duration: str
    event: str
    covariates: Sequence[str]
    n: int
    n_events: int
    means: np.ndarray
    coefficients: np.ndarray
    std_errors: np.ndarray

    def relative_hazard(self) -> Column:
        """Return each row's hazard relative to the hazard at the covariate means."""
        if np.isnan(self.coefficients).any():
            return F.lit(None).cast("double")
        return F.exp(
            linear_combination(
                self.covariates, self.coefficients, -self.coefficients @ self.means
            )
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the counts, ``coefficient``, ``std_error``, ``hazard_ratio`` and its Wald interval per ``term``."""
        terms = zip(self.covariates, self.coefficients, self.std_errors)
        rows = [
            (term, self.n, self.n_events, coefficient, std_error)
            for term, coefficient, std_error in terms
        ]
        summary_df = create_small_dataframe(
            spark,
            rows,
            "term string, n bigint, n_events bigint, coefficient double, std_error double",
        )
        return with_ratio_interval(summary_df, "hazard_ratio")


def fit_cox(
    df: DataFrame, duration: str, event: str, covariates: Sequence[str]
) -> CoxFit:
    """Fit a Cox model by maximizing the partial likelihood, using Efron's method for ties.

    Each Newton step aggregates ``df`` to one row per distinct duration, so durations must be coarse, such as days.
    """
    names = [f"x{index}" for index in range(len(covariates))]
    complete_df = (
        df.select(duration, F.col(event).cast("int"), *covariates)
        .toDF("duration", "event", *names)
        .dropna()
    )
    moments = table_moments(complete_df, ["event", *names])
    means = moments.mean[1:]
    scales = moments.scale[1:]
    n_events = round(moments.n * moments.mean[0])
    design_df = complete_df.withColumns(
        {
            name: (F.col(name) - mean) / scale
            for name, mean, scale in zip(names, means, scales)
        }
    )
    log_hazard = F.expr(
        " + ".join(f"beta[{index}] * {name}" for index, name in enumerate(names))
    )

    def evaluate(beta: np.ndarray) -> Evaluation:
        scored_df = with_parameters(design_df, "beta", beta).withColumn(
            "log_hazard", log_hazard
        )
        return _efron_likelihood(scored_df, names, n_events)

    is_identified = n_events > 0 and (moments.deviation[1:] > 0).all()
    optimum = maximize(evaluate, np.zeros(len(names))) if is_identified else None
    coefficients = std_errors = np.full(len(names), np.nan)
    if optimum is not None:
        coefficients = optimum[0] / scales
        std_errors = np.sqrt(np.diag(np.linalg.inv(optimum[1].information))) / scales
    return CoxFit(
        duration,
        event,
        covariates,
        moments.n,
        n_events,
        means,
        coefficients,
        std_errors,
    )


def _efron_likelihood(df: DataFrame, names: Sequence[str], n_events: int) -> Evaluation:
    """Sum one log-likelihood term per event. For the k-th of d ties, the risk set excludes k/d of the tied hazard."""
    pairs = [(a, b) for a in names for b in names]
    factors = {
        "one": "1",
        **{name: name for name in names},
        **{a + b: f"{a} * {b}" for a, b in pairs},
    }
    sums = {
        name: F.expr(f"sum(event * {name})") for name in ("event", "log_hazard", *names)
    }
    for name, factor in factors.items():
        sums[f"risk_{name}"] = F.expr(f"sum(exp(log_hazard) * {factor})")
        sums[f"tied_{name}"] = F.expr(f"sum(event * exp(log_hazard) * {factor})")
    risk_set_window = Window.orderBy(F.desc("duration"))
    terms_df = (
        summarize(df, ["duration"], **sums)
        .withColumns(
            {
                f"risk_{name}": F.sum(f"risk_{name}").over(risk_set_window)
                for name in factors
            }
        )
        .filter("event > 0")
        .withColumn(
            "first", F.expr(f"explode(sequence(0, event - 1, {_TERMS_PER_TASK}))")
        )
        .repartition(math.ceil(n_events / _TERMS_PER_TASK), "duration", "first")
        .withColumn(
            "k",
            explode_range(
                F.col("first"), F.expr(f"least(event, first + {_TERMS_PER_TASK}) - 1")
            ),
        )
    )
    adjusted_risk = {
        name: F.expr(f"risk_{name} - k / event * tied_{name}") for name in factors
    }
    total_hazard = F.when(adjusted_risk["one"] > 0, adjusted_risk["one"]).otherwise(
        np.nan
    )
    mean = {name: adjusted_risk[name] / total_hazard for name in factors}
    log_likelihood = F.sum(F.expr("log_hazard / event") - F.log(total_hazard))
    gradient = F.array(
        *(F.sum(F.expr(f"{name} / event") - mean[name]) for name in names)
    )
    information = F.array(*(F.sum(mean[a + b] - mean[a] * mean[b]) for a, b in pairs))
    result = collect_single_row(terms_df.agg(log_likelihood, gradient, information))
    return Evaluation(
        result[0], np.array(result[1]), np.reshape(result[2], (len(names), -1))
    )


def cox_survival_curves(df: DataFrame, fit: CoxFit, profiles: Column) -> DataFrame:
    """Return the fitted ``cumulative_hazard`` and ``survival`` at each duration, using Breslow's baseline hazard.

    ``profiles`` is an array of structs, one per curve, each holding the covariates and any pass-through labels.
    """
    order_cols = [fit.duration]
    complete_df = df.dropna(subset=[fit.duration, fit.event, *fit.covariates])
    totals_df = summarize(
        complete_df,
        order_cols,
        events=F.count_if(fit.event),
        hazard=F.sum(fit.relative_hazard()),
    )
    risk_sets_df = cumulative_sum_over_ranges(
        partition_by_range(totals_df, order_cols), order_cols, ["hazard"]
    )
    increments_df = risk_sets_df.withColumn(
        "jump", F.expr("try_divide(events, hazard_total - hazard_cum + hazard)")
    )
    curves_df = cumulative_sum_over_ranges(increments_df, order_cols, ["jump"]).select(
        F.inline(profiles), fit.duration, "jump_cum"
    )
    cum_hazard = F.col("jump_cum") * fit.relative_hazard()
    return curves_df.withColumns(
        {"cumulative_hazard": cum_hazard, "survival": F.exp(-cum_hazard)}
    ).drop("jump_cum")
