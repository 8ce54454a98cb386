"""Test operators on small hand-computed examples, including ties and boundary values."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from mercastat.operators.clustering import silhouette
from mercastat.operators.mean_tests import mann_whitney
from mercastat.operators.monitoring import (
    cusum_chart,
    drift_tests,
    ewma_chart,
    with_retraining_policy,
)
from mercastat.operators.survival import kaplan_meier
from mercastat.operators.text import Vocabulary
from tests.support import assert_close, to_sorted_pandas


def series(spark, *values):
    return spark.createDataFrame(
        [(day, float(value)) for day, value in enumerate(values)], "day int, x double"
    )


def test_subject_censored_at_event_time_is_still_at_risk(spark):
    observations = [(1, True), (2, True), (2, False), (3, False), (4, True), (4, True)]
    curve = to_sorted_pandas(
        kaplan_meier(
            spark.createDataFrame(observations, "days int, came boolean"),
            "days",
            "came",
        ),
        "days",
    )
    assert_close(
        curve[["at_risk", "n_events", "n_censored"]],
        [[6, 1, 0], [5, 1, 1], [3, 0, 1], [2, 2, 0]],
    )
    assert_close(curve.survival, [5 / 6, 2 / 3, 2 / 3, 0])
    assert_close(
        curve.loc[[0, 3], ["ci_low", "ci_high"]],
        [[0.2731, 0.9747], [np.nan, np.nan]],
        atol=1e-4,
    )


def test_cusum_is_floored_at_zero_and_alarms_only_above_control_limit(spark):
    # The baseline has mean 2 and standard deviation 2, so each day adds x - 3 and the control limit is 6.
    chart = to_sorted_pandas(
        cusum_chart(
            series(spark, 0, 2, 4, 0, 9, 4, 0, 7), "day", "x", F.col("day") < 3
        ),
        "day",
    )
    assert_close(chart.cusum, [0, 0, 1, 0, 6, 7, 4, 8])
    assert chart.day[chart.is_alarm].tolist() == [5, 7]
    assert chart.day[chart.is_change_point].tolist() == [5]


def test_ewma_with_smoothing_factor_of_one_half(spark):
    chart = to_sorted_pandas(
        ewma_chart(series(spark, 9, 10, 11, 2), "day", "x", span=3, baseline_rows=3),
        "day",
    )
    assert_close(chart.ewma, [9, 29 / 3, 73 / 7, 89 / 15])
    assert_close(chart[["lower_limit", "center", "upper_limit"]], [[7, 10, 13]] * 4)
    assert chart.is_alarm.tolist() == [False, False, False, True]


def test_ks_statistic_compares_cdfs_at_and_just_below_each_value(spark):
    baseline = [(None, 1.0, 1), (None, 2.0, 2), (None, 3.0, 1)]
    months = [
        (1, 1.0, 1),
        (1, 2.0, 2),
        (1, 3.0, 1),
        (2, 3.0, 5),
        (3, 0.0, 1),
        (3, 2.0, 1),
        (4, 9.0, 1),
    ]
    counts = spark.createDataFrame(baseline + months, "month int, value double, n long")
    assert_close(
        to_sorted_pandas(drift_tests(counts, "month"), "month").ks_stat,
        [0, 0.75, 0.5, 1],
    )


def test_mann_whitney_counts_ties_as_one_half(spark):
    rows = (
        [(x, True) for x in (1.0, 2.0, 2.0)]
        + [(x, False) for x in (2.0, 3.0, 4.0, 5.0, None)]
        + [(9.0, None)]
    )
    result = to_sorted_pandas(
        mann_whitney(
            spark.createDataFrame(rows, "x double, first boolean"), "x", F.col("first")
        )
    )
    # Three of the seven values are tied, so the tie-corrected variance is 3 * 4 / 12 * (8 - 24 / 42).
    expected = [3, 4, 2, 3.5, 1, 4.5 / math.sqrt(52 / 7)]
    assert_close(
        result[["n_a", "n_b", "median_a", "median_b", "u_stat", "z_stat"]], [expected]
    )


def test_metric_at_threshold_does_not_trigger_retraining(spark):
    policy = to_sorted_pandas(
        with_retraining_policy(series(spark, 0.8, 0.79, 0.9), "day", "x", 0.8), "day"
    )
    assert policy.action.tolist() == ["monitor", "retrain", "monitor"]
    assert policy.version.tolist() == ["v1.0", "v1.0", "v1.1"]


def test_tfidf_weights(spark):
    texts = spark.createDataFrame(
        [(1, "Late, late box"), (2, "a box"), (3, None)], "id int, text string"
    )
    vocabulary = Vocabulary.fit(texts, "text", min_documents=1, max_share=1.0)
    weights = to_sorted_pandas(vocabulary.weights(texts, "text"), "id", "term")
    box_tfidf = 1 + math.log(4 / 3)
    late_tfidf = 2 * (1 + math.log(2))
    assert weights.term.tolist() == ["box", "late", "box"]
    assert_close(
        weights.weight,
        [
            box_tfidf / math.hypot(box_tfidf, late_tfidf),
            late_tfidf / math.hypot(box_tfidf, late_tfidf),
            1,
        ],
    )


def test_silhouette_matches_brute_force_on_heavy_tailed_data(spark):
    points = np.random.default_rng(3).lognormal(0, 2, (600, 2))
    labels = (points[:, 0] > 2).astype(int)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    same_cluster = labels[:, None] == labels
    intra_dist = (distances * same_cluster).sum(axis=1) / (same_cluster.sum(axis=1) - 1)
    inter_dist = (distances * ~same_cluster).sum(axis=1) / (~same_cluster).sum(axis=1)
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=["x", "y"]).assign(cluster=labels)
    )
    assert_close(
        silhouette(df, ["x", "y"]),
        ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean(),
        atol=0.02,
    )
