"""Classification and forecast metrics. Labels are boolean or 0/1; curves are exact, with one point per score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import (
    ColumnOrName,
    as_column,
    constant_array,
    explode_range,
    sum_or_zero,
)
from mercastat.operators.frames import alias_columns, summarize
from mercastat.operators.ordering import running_totals


def confusion_counts(
    df: DataFrame, label: str, is_flagged: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    is_positive = F.col(label).cast("boolean")
    return summarize(
        df,
        by,
        tp=F.count_if(is_positive & is_flagged),
        fp=F.count_if(~is_positive & is_flagged),
        fn=F.count_if(is_positive & ~is_flagged),
        tn=F.count_if(~is_positive & ~is_flagged),
    )


def with_confusion_metrics(counts: DataFrame) -> DataFrame:
    """Add ``recall``, ``false_positive_rate``, ``precision``, ``f1`` and ``accuracy``, each null where undefined."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
    )


def score_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct ``score``."""
    is_positive = F.col(label).cast("boolean")
    valid_df = df.dropna(subset=[label, score])
    keys = [*by, F.col(score).alias("score")]
    return summarize(
        valid_df,
        keys,
        positives=F.count_if(is_positive),
        negatives=F.count_if(~is_positive),
    )


def threshold_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves from :func:`score_counts`, flagging scores >= ``threshold``."""
    confusion_df = running_totals(
        counts, [F.desc("score")], ["positives", "negatives"], by
    ).selectExpr(
        *by,
        "score AS threshold",
        "positives",
        "negatives",
        "positives_cum AS tp",
        "negatives_cum AS fp",
        "positives_total - positives_cum AS fn",
        "negatives_total - negatives_cum AS tn",
    )
    return with_confusion_metrics(confusion_df)


def curve_areas(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_positive``, ``base_rate``, ``roc_auc`` (ties count half) and ``average_precision``."""
    positives = sum_or_zero("positives")
    negatives = sum_or_zero("negatives")
    return summarize(
        curve,
        by,
        n=positives + negatives,
        n_positive=positives,
        base_rate=F.try_divide(positives, positives + negatives),
        roc_auc=F.try_divide(
            F.expr("sum(negatives * (tp - positives / 2))"),
            positives.cast("double") * negatives,
        ),
        average_precision=F.try_divide(F.expr("sum(precision * positives)"), positives),
    )


def cost_curve(
    df: DataFrame,
    label: str,
    score: str,
    thresholds: Sequence[float],
    costs: dict[str, float],
) -> DataFrame:
    """Compute confusion counts, mean ``cost`` per row and ``is_best`` for each ``step`` of ascending thresholds.

    ``costs`` maps the outcomes ``tp``, ``fp``, ``fn`` and ``tn`` to unit costs. Each row is counted once, under the
    highest threshold it meets, so the aggregation input does not grow with the number of thresholds.
    """
    cutoffs = constant_array(thresholds)
    highest_step = F.size(F.filter(cutoffs, lambda cutoff: F.col(score) >= cutoff)) - 1
    counts = score_counts(
        df.dropna(subset=score).withColumn("step", highest_step), label, "step"
    )
    steps = df.sparkSession.range(0, 1, 1, 1).select(
        explode_range(0, len(thresholds) - 1), F.lit(0), F.lit(0)
    )
    padded_counts = counts.union(steps).withColumnRenamed("score", "step")
    step_counts = summarize(
        padded_counts, ["step"], p=F.sum("positives"), n=F.sum("negatives")
    )

    window = Window.partitionBy()
    cumulative_window = window.orderBy(F.desc("step"))
    tp = F.sum("p").over(cumulative_window)
    fp = F.sum("n").over(cumulative_window)
    outcomes = {
        "tp": tp,
        "fp": fp,
        "fn": F.sum("p").over(window) - tp,
        "tn": F.sum("n").over(window) - fp,
    }
    total_cost_sql = " + ".join(
        f"{name} * {float(unit_cost)}D" for name, unit_cost in costs.items()
    )
    return (
        step_counts.select(
            "step", F.get(cutoffs, "step").alias("threshold"), *alias_columns(outcomes)
        )
        .filter("step >= 0")
        .withColumn("cost", F.expr(f"try_divide({total_cost_sql}, tp + fp + fn + tn)"))
        .withColumn("is_best", F.row_number().over(window.orderBy("cost", "step")) == 1)
    )


def brier_score(label: ColumnOrName, score: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean squared difference between probability and outcome."""
    return F.avg((as_column(score) - as_column(label).cast("int")) ** 2)


def reliability_bins(
    df: DataFrame, label: str, score: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean_score`` and ``observed_rate`` per non-empty score ``bin``, plus the overall ``brier``.

    Only scores in [0, 1] are used. Bins are right-inclusive, and the first bin also includes 0.
    """
    nearest_edge = F.rint(F.col(score) * bins).cast("int")
    bin_number = F.greatest(
        nearest_edge + (F.col(score) > nearest_edge / bins).cast("int"), F.lit(1)
    )
    bin_stats = summarize(
        df.filter(F.col(score).between(0, 1) & F.col(label).isNotNull()),
        [*by, bin_number.alias("bin")],
        n=F.count("*"),
        mean_score=F.avg(score),
        observed_rate=F.avg(F.col(label).cast("int")),
        brier=brier_score(label, score),
    )
    window = Window.partitionBy(*by)
    return bin_stats.withColumn(
        "brier",
        F.sum(F.col("brier") * F.col("n")).over(window) / F.sum("n").over(window),
    )


def with_forecast_errors(
    series: DataFrame, actual: str, forecast: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each period's ``abs_error``, ``pct_error`` and ``sym_pct_error``, plus series-level error metrics.

    The metrics are ``mae``, ``rmse``, ``mape`` and ``smape``. Division by zero yields null, which the means ignore.
    """
    abs_error = F.abs(F.col(actual) - F.col(forecast))
    pct_error = F.try_divide(100 * abs_error, F.abs(actual))
    sym_pct_error = F.try_divide(200 * abs_error, F.abs(actual) + F.abs(forecast))
    window = Window.partitionBy(*by)
    errors = {
        "abs_error": abs_error,
        "pct_error": pct_error,
        "sym_pct_error": sym_pct_error,
        "mae": F.avg(abs_error).over(window),
        "rmse": F.sqrt(F.avg(abs_error**2).over(window)),
        "mape": F.avg(pct_error).over(window),
        "smape": F.avg(sym_pct_error).over(window),
    }
    return series.withColumns(errors)
