"""Treatment effect estimation from observational data. The treatment is a boolean column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import clip, linear_combination
from mercastat.operators.binning import Binning
from mercastat.operators.frames import summarize
from mercastat.operators.glm import BINOMIAL, fit_glm
from mercastat.operators.moments import table_moments
from mercastat.operators.trees import train_forest
from mercastat.session import map_concurrently


def naive_effect(outcome: str, treatment: str) -> Column:
    """Return an aggregate expression for the mean outcome of the treated group minus that of the control group."""
    return F.avg(F.when(F.col(treatment), F.col(outcome))) - F.avg(
        F.when(~F.col(treatment), F.col(outcome))
    )


def with_propensity(
    df: DataFrame, treatment: str, confounders: Sequence[str], margin: float = 0.0
) -> DataFrame:
    """Add ``propensity``, the probability of treatment, clipped to ``[margin, 1 - margin]``.

    Uses logistic regression with a unit penalty, which keeps the coefficients finite under perfect separation.
    """
    model = fit_glm(df, treatment, confounders, BINOMIAL, penalty=1.0)
    return df.withColumn("propensity", clip(model.predict(), margin, 1 - margin))


def estimate_average_effects(
    df: DataFrame, outcome: str, treatment: str, confounders: Sequence[str]
) -> DataFrame:
    """Return four average treatment effect estimates, null if either group is empty. Requires a ``propensity`` column.

    ``naive_effect`` ignores confounders, ``weighted_effect`` uses inverse propensity weighting and ``regression_effect``
    uses a linear outcome model. The doubly robust ``robust_effect`` is consistent if either model is correct.
    """
    encoded_df = df.withColumn("_dose", F.col(treatment).cast("double"))
    intercept, slopes = table_moments(
        encoded_df, [outcome, *confounders, "_dose"]
    ).regress_first()
    residual = F.col(outcome) - linear_combination(
        [*confounders, "_dose"], slopes, intercept
    )
    weight = F.try_divide(F.lit(1.0), F.col("propensity") - (1 - F.col("_dose")))
    naive = naive_effect(outcome, treatment)
    estimates = {
        "naive_effect": naive,
        "weighted_effect": F.avg(weight * F.col(outcome)),
        "regression_effect": F.lit(slopes[-1]),
        "robust_effect": F.avg(weight * residual) + slopes[-1],
    }
    guarded_estimates = {
        name: F.when(naive.isNotNull(), estimate)
        for name, estimate in estimates.items()
    }
    return summarize(
        encoded_df, n=F.count("*"), n_treated=F.count_if(treatment), **guarded_estimates
    )


def with_uplift(
    df: DataFrame,
    outcome: str,
    treatment: str,
    binning: Binning,
    trees: int,
    depth: int,
) -> DataFrame:
    """Fit a T-learner (one forest per group) and add ``if_treated``, ``if_control`` and their difference ``uplift``."""
    treated_model, control_model = map_concurrently(
        df.sparkSession,
        lambda is_treated: train_forest(
            df.filter(F.col(treatment) == is_treated), outcome, binning, trees, depth
        ),
        [True, False],
    )
    scored_df = control_model.score(treated_model.score(df, "if_treated"), "if_control")
    return scored_df.withColumn("uplift", F.col("if_treated") - F.col("if_control"))
