"""Test column functions against published tables and the standard library."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercastat.functions import dates, distributions, exact_tails
from mercastat.functions.arithmetic import money_sum
from mercastat.functions.geo import great_circle_km
from mercastat.functions.randomness import keyed_laplace_noise, uniform
from tests.support import assert_close, to_sorted_pandas, t_tail

KNOWN_VALUES = [
    (distributions.normal_p_value, (30.0,), math.erfc(30 / math.sqrt(2)), 1e-10),
    (distributions.normal_p_value, (38.0,), 0.0, 0),
    (distributions.normal_cdf, (-1.959963984540054,), 0.025, 1e-10),
    (distributions.normal_quantile, (0.975,), 1.959963984540054, 1e-10),
    (distributions.t_p_value, (1.0, 1), 0.5, 1e-10),
    (distributions.t_p_value, (0.0, 7), 1.0, 0),
    (distributions.t_p_value, (25.0, 3000.5), t_tail(25, 3000.5), 1e-9),
    (distributions.t_p_value, (6.0, 1e11), t_tail(6, 1e11), 1e-9),
    (distributions.t_p_value, (2.0, 0), None, 0),
    (distributions.t_critical, (1,), 12.706204736, 1e-9),
    (distributions.t_critical, (10,), 2.228138852, 1e-9),
    (distributions.t_critical, (0,), None, 0),
    (distributions.f_p_value, (3.0984, 3, 20), 0.05, 1e-4),
    (distributions.chi_square_p_value, (11.0705, 5), 0.05, 1e-4),
    (distributions.kolmogorov_p_value, (1.3580986,), 0.05, 1e-6),
    (distributions.kolmogorov_p_value, (0.5,), 0.9639452437, 1e-9),
    (distributions.kolmogorov_p_value, (0.0,), 1.0, 0),
    (distributions.gamma_quantile, (0.9, 1.0), math.log(10), 1e-10),
    (distributions.gamma_shape, (np.euler_gamma,), 1.0, 1e-7),
    (distributions.gamma_shape, (1 / 2000 + 1 / 12e6,), 1000.0, 1e-9),
    (distributions.beta_density, (0.5, 2.0, 3.0), 1.5, 1e-10),
    (distributions.beta_density, (0.0, 2.0, 3.0), 0.0, 0),
    (distributions.beta_density, (0.0, 0.5, 3.0), None, 0),
    (exact_tails.studentized_range_critical, (4, 20), 3.958, 2e-4),
    (exact_tails.studentized_range_critical, (3, 1), 26.98, 2e-4),
    (exact_tails.studentized_range_critical, (4, 10**10), 3.633, 2e-4),
    (exact_tails.studentized_range_critical, (2, 10), 2.228138852 * math.sqrt(2), 1e-8),
    (
        exact_tails.studentized_range_p_value,
        (2 * math.sqrt(2), 2, 30),
        t_tail(2, 30),
        1e-8,
    ),
    (exact_tails.studentized_range_p_value, (None, 2, 30), None, 0),
    (exact_tails.fisher_p_value, (3, 1, 1, 3), 34 / 70, 1e-10),
    (
        exact_tails.fisher_p_value,
        (10**9 + 20_000, 10**9 - 20_000, 10**9 - 20_000, 10**9 + 20_000),
        0.20591,
        1e-4,
    ),
    (exact_tails.fisher_p_value, (10**9, 1, 1, 10**9), 0.0, 0),
    (great_circle_km, (0.0, 0.0, 0.0, 180.0), math.pi * 6371, 1e-10),
    (great_circle_km, (None, 0.0, 0.0, 1.0), None, 0),
]


@pytest.mark.parametrize("function, arguments, expected, tolerance", KNOWN_VALUES)
def test_known_value(spark, function, arguments, expected, tolerance):
    (value,) = spark.range(0, 1, 1, 1).select(function(*map(F.lit, arguments))).first()
    assert value == (
        None if expected is None else pytest.approx(expected, rel=tolerance, abs=0)
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    start, end = (
        dates.parse_time(F.lit(text))
        for text in ("2017-10-14 00:30:00", "2017-10-15 00:30:00")
    )
    row = (
        spark.range(1)
        .select(
            dates.days_between(start, end), dates.week_end(start), dates.week_end(end)
        )
        .first()
    )
    assert tuple(row) == (1.0, date(2017, 10, 15), date(2017, 10, 15))


def test_money_sum_is_exact(spark):
    amounts = spark.range(100_000).select(F.when(F.col("id") > 0, 0.1).alias("amount"))
    assert amounts.agg(money_sum("amount")).first()[0] == 9999.9
    assert amounts.where("amount IS NULL").agg(money_sum("amount")).first()[0] == 0


def test_hash_based_random_values_follow_expected_distributions(spark):
    samples = spark.range(50_000).select(
        uniform("a", "id"), uniform("b", "id"), keyed_laplace_noise("test", "id")
    )
    a, b, noise = to_sorted_pandas(samples.toDF("a", "b", "noise")).to_numpy().T
    assert_close(np.quantile(a, [0.1, 0.5, 0.9]), [0.1, 0.5, 0.9], atol=0.01)
    assert_close(
        [np.corrcoef(a, b)[0, 1], noise.mean(), np.abs(noise).mean(), noise.var() / 2],
        [0, 0, 1, 1],
        atol=0.03,
    )
