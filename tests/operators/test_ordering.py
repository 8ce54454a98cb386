"""Test running totals, ranks and quantiles across partitionings, on data skewed toward one group and one value."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercastat.operators.correlation import kendall_tau
from mercastat.operators.density import binned_trend, histogram, kernel_density
from mercastat.operators.multiple_testing import with_adjusted_p_values
from mercastat.operators.ordering import (
    RANGE_COLUMN,
    average_ranks,
    running_totals,
    partition_by_range,
    with_row_index,
)
from mercastat.operators.quantiles import quantiles
from mercastat.operators.sampling import sample_rows, with_holdout
from tests.support import assert_close, to_sorted_pandas


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = np.where(rng.random(900) < 1 / 3, 2.5, rng.normal(size=900).round(1) * 5)
    x[::50] = np.nan
    group = rng.choice(["hot", "cold", None], 900, p=[0.7, 0.2, 0.1])
    return pd.DataFrame(
        {"id": range(900), "group": ["alone", "alone", *group[2:]], "x": x}
    )


@pytest.fixture(params=[1, 13])
def table(spark, rows, request):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield spark.createDataFrame(rows.sample(frac=1, random_state=request.param))
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_running_totals(table, rows):
    result = to_sorted_pandas(
        running_totals(table, [F.desc("id")], ["x"], ["group"]), "id"
    )
    groups = rows[::-1].fillna({"x": 0}).groupby("group", dropna=False).x
    assert_close(result.x_cum, groups.cumsum().sort_index())
    assert_close(result.x_total, groups.transform("sum").sort_index())


def test_skewed_group_is_spread_across_range_partitions(table):
    sizes = to_sorted_pandas(
        partition_by_range(table, ["group", "id"], 10).groupBy(RANGE_COLUMN).count()
    )["count"]
    assert len(sizes) == 10 and sizes.max() < 135


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_row_index_and_average_ranks(table, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr("mercastat.operators.joins.MAX_BROADCAST_ROWS", broadcast_limit)
    indexed_df, n = with_row_index(table, [F.desc("id")])
    assert n == 900 and to_sorted_pandas(indexed_df, "id").position.tolist() == list(
        range(899, -1, -1)
    )
    assert_close(to_sorted_pandas(average_ranks(table, ["x"]), "id").x, rows.x.rank())


def test_holdout_and_folds_are_balanced_and_independent_of_partitioning(
    spark, table, rows
):
    result = to_sorted_pandas(
        with_holdout(table, ["id"], 0.3, ["group"], folds=3), "id"
    )
    assert result.is_test.sum() == 270 and result.fold.isna().equals(result.is_test)
    for _, stratum in result.groupby("group", dropna=False):
        assert (
            abs(stratum.is_test.sum() - 0.3 * len(stratum)) < 1
            and np.ptp(stratum.fold.value_counts()) <= 1
        )
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert to_sorted_pandas(
        with_holdout(spark.createDataFrame(rows), ["id"], 0.3, ["group"], folds=3), "id"
    ).equals(result)


def test_small_sample_is_subset_of_large_sample(spark):
    small, large = (
        sample_rows(spark.range(150_000), ["id"], size) for size in (10, 120_000)
    )
    assert large.count() == 120_000 and small.exceptAll(large).isEmpty()


def test_false_discovery_rate_with_tied_and_null_p_values(table, rows):
    p = rows.x.abs() / 100
    result = to_sorted_pandas(
        with_adjusted_p_values(table.withColumn("p_value", F.abs("x") / 100), "id"),
        "id",
    )
    scaled_p = p * p.count() / p.rank(method="max")
    assert_close(result.fdr_p, [scaled_p[p >= p_value].min() for p_value in p])
    assert_close(result.bonferroni_p, np.minimum(p * p.count(), 1))


def test_kendall_tau_with_many_range_buckets(table, rows):
    x, y = rows.dropna(subset="x").eval("y = id % 37 + x")[["x", "y"]].to_numpy().T
    signs_x = np.sign(x[:, None] - x)
    signs_y = np.sign(y[:, None] - y)
    tau = (signs_x * signs_y).sum() / np.sqrt(
        np.abs(signs_x).sum() * np.abs(signs_y).sum()
    )
    points = table.selectExpr("x", "id % 37 + x AS y", "1 AS z")
    assert_close(
        to_sorted_pandas(
            kendall_tau(points, ["x", "y", "z"], 25), "metric_a", "metric_b"
        ).kendall,
        [tau, np.nan, np.nan],
    )


def test_histogram_assigns_amount_on_bin_edge_to_upper_bin(spark):
    amounts = spark.range(51).select((F.col("id") * 7 / 100).alias("x"))
    assert to_sorted_pandas(
        histogram(amounts, "x", 50, decimals=2), "bin"
    ).n.tolist() == [1] * 49 + [2]


def test_density_and_trend_per_group(table, rows):
    curve = to_sorted_pandas(
        kernel_density(table, "x", 30, ["group"]).where("group IS NULL"), "point"
    )
    x = rows.x[rows.group.isna()]
    bandwidth = x.std() * x.count() ** -0.2
    grid = np.linspace(x.min(), x.max(), 30)
    densities = [
        np.exp(-(((point - x) / bandwidth) ** 2) / 2).mean()
        / bandwidth
        / np.sqrt(2 * np.pi)
        for point in grid
    ]
    assert_close([curve.x, curve.density], [grid, densities], atol=1e-4)
    trend = to_sorted_pandas(
        binned_trend(table.withColumn("y", 2 * F.col("id")), "id", "y", 9), "bin"
    )
    assert_close([trend.n, trend.mean_y], [[100] * 9, np.arange(9) * 200 + 99])
