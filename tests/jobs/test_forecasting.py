"""Verify forecasts against step-by-step reference implementations."""

import numpy as np
import pandas as pd

from mercastat.jobs.forecasting.daily import (
    HOLIDAYS,
    daily_orders_holiday_forecast,
    daily_orders_stl,
)
from mercastat.jobs.forecasting.revenue import daily_revenue_event_forecast
from mercastat.jobs.forecasting.weekly import (
    category_forecast_backtest,
    state_stationarity_tests,
    weekly_orders_arima,
)
from mercastat.sources.output import JobOutput
from tests.jobs.runs import parametrize_jobs
from tests.support import Z95, assert_close, to_sorted_pandas, least_squares

AR_GRID, MA_GRID = (axis.ravel() for axis in np.mgrid[-1:1:81j, -1:1:81j])
WEEK = "(order_purchase_timestamp::DATE - DATE '2017-01-02') // 7"
IN_PANEL = "order_purchase_timestamp::DATE BETWEEN '2017-01-02' AND '2018-07-29'"
DAILY = """
    SELECT order_purchase_timestamp::DATE AS day, count(*) AS n FROM shop_orders
    WHERE order_status != 'canceled' AND day BETWEEN '2017-01-01' AND '2018-08-31' GROUP BY day ORDER BY day
"""


def one_step_errors(y, ar, ma):
    errors, prev_diff = [0 * ar], 0
    for diff in np.diff(y):
        errors.append(diff - ar * prev_diff - ma * errors[-1])
        prev_diff = diff
    return np.array(errors[1:])


def arma_forecast(y, ar, ma, steps):
    y, error = list(y), one_step_errors(y, ar, ma)[-1]
    for _ in range(steps):
        y.append(y[-1] + ar * (y[-1] - y[-2]) + ma * error)
        error = 0
    return np.array(y[-steps:])


def forecast_margins(ar, ma, sigma2, steps):
    impulse_response = np.r_[1, arma_forecast([0, 1], ar, ma, steps - 1)]
    return Z95 * np.sqrt(sigma2 * np.cumsum(impulse_response**2))


def min_grid_mse(y):
    return (one_step_errors(y, AR_GRID, MA_GRID) ** 2).mean(axis=0).min()


def panel(data, key, tables):
    counts = data.sql(
        f"SELECT {key} AS key, {WEEK} AS week, count(*) AS n FROM {tables} WHERE {IN_PANEL} GROUP BY ALL"
    )
    return (
        counts.dropna()
        .pivot(index="week", columns="key", values="n")
        .reindex(range(82))
        .fillna(0)
    )


@parametrize_jobs(weekly_orders_arima)
def test_weekly_arima(run, data):
    result = run.rows("week_end")
    timestamps = data.sql(
        "SELECT order_purchase_timestamp AS t FROM shop_orders"
    ).query("'2017-01-01' <= t <= '2018-08-01'")
    y = timestamps.resample("W", on="t").size()
    fit = result.iloc[0]
    errors = one_step_errors(y, fit.ar, fit.ma)
    forecast = arma_forecast(y, fit.ar, fit.ma, 8)
    assert result.week_end.tolist() == list(
        pd.date_range(y.index[0], periods=len(y) + 8, freq="W").date
    )
    assert_close(result.n_orders, [*y, *[np.nan] * 8])
    assert_close(result.predicted, [np.nan, *(y.iloc[1:] - errors), *forecast])
    assert_close(
        result.ci_high,
        [
            *[np.nan] * len(y),
            *(forecast + forecast_margins(fit.ar, fit.ma, fit.sigma2, 8)),
        ],
    )
    assert_close(result.sigma2, (errors**2).mean())
    assert fit.sigma2 <= min_grid_mse(y) * 1.0001


@parametrize_jobs(daily_revenue_event_forecast)
def test_event_forecast(run, data):
    result = run.rows("day")
    payments = data.sql(
        "SELECT order_purchase_timestamp AS t, payment_value FROM shop_orders NATURAL JOIN order_payments"
    )
    revenue = (
        payments.resample("D", on="t")
        .payment_value.sum()
        .reindex(pd.date_range("2017-01-01", "2018-08-31"))
    )
    is_event = (revenue.index >= "2017-11-20") & (revenue.index <= "2017-11-26")
    fit = result.iloc[0]
    baseline = (revenue - fit.event_effect * is_event).iloc[:-45]
    forecast = arma_forecast(baseline, fit.ar, fit.ma, 45)
    assert_close(
        result[["revenue", "is_event", "is_test"]].T,
        [revenue, is_event, np.arange(608) >= 563],
    )
    assert_close(result.forecast, [*[np.nan] * 563, *forecast])
    assert_close(
        result.ci_low.iloc[-45:],
        forecast - forecast_margins(fit.ar, fit.ma, fit.sigma2, 45),
    )
    assert_close(fit.sigma2, (one_step_errors(baseline, fit.ar, fit.ma) ** 2).mean())
    for effect in np.linspace(-1, 1, 9) * revenue.max():
        assert (
            fit.sigma2
            <= min_grid_mse((revenue - effect * is_event).iloc[:-45]) * 1.0001
        )


@parametrize_jobs(category_forecast_backtest)
def test_category_backtest(run, data):
    result = run.rows("week_end")
    counts = panel(
        data,
        "product_category_name",
        "order_items NATURAL JOIN shop_orders NATURAL JOIN products",
    )
    assert len(result) == 8 * counts.shape[1]
    for category, rows in result.groupby("product_category_name"):
        (train, actual), fit = np.split(counts[category].to_numpy(), [74]), rows.iloc[0]
        forecast = arma_forecast(train, fit.ar, fit.ma, 8)
        assert_close(
            rows[["actual", "naive", "forecast"]].T, [actual, [train[-1]] * 8, forecast]
        )
        assert_close(
            [fit.mae, fit.naive_mae],
            [np.abs(actual - forecast).mean(), np.abs(actual - train[-1]).mean()],
        )
        assert (one_step_errors(train, fit.ar, fit.ma) ** 2).mean() <= min_grid_mse(
            train
        ) * 1.001


def dickey_fuller_fit(y, lags, start):
    diffs = np.diff(y, prepend=np.nan)
    design = np.array(
        [[1, y[t - 1], *diffs[t - lags : t]] for t in range(start, len(y))]
    )
    beta = least_squares(design, diffs[start:])
    rss = ((diffs[start:] - design @ beta) ** 2).sum()
    if np.linalg.matrix_rank(design) < lags + 2 or rss < 1e-9:
        return None
    return rss, beta[1] / np.sqrt(
        rss / (len(design) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
    )


@parametrize_jobs(state_stationarity_tests)
def test_unit_roots(run, data):
    result = run.rows().set_index(["customer_state", "series"])
    counts = panel(data, "customer_state", "shop_orders NATURAL JOIN shop_customers")
    assert len(result) == 2 * counts.shape[1]
    for state, level in counts.items():
        for series, y in (("level", level.to_numpy()), ("change", np.diff(level))):
            fits = [(lags, dickey_fuller_fit(y, lags, 13)) for lags in range(13)]
            _, lags = min(
                ((len(y) - 13) * np.log(fit[0]) + 2 * lags, lags)
                for lags, fit in fits
                if fit
            )
            statistic = dickey_fuller_fit(y, lags, lags + 1)[1]
            assert_close(
                result.loc[state, series],
                [lags, len(y) - lags - 1, statistic, statistic < -2.8615],
            )


def loess_at(y, weights, span, x0):
    neighbors = np.argsort(np.abs(np.arange(len(y)) - x0), kind="stable")[:span]
    w = (
        1 - (np.abs(neighbors - x0) / np.abs(neighbors - x0).max()) ** 3
    ) ** 3 * weights[neighbors]
    if w.sum() == 0:
        return y[min(max(x0, 0), len(y) - 1)]
    x = neighbors - np.average(neighbors, weights=w)
    y_mean = np.average(y[neighbors], weights=w)
    if np.sqrt(np.average(x**2, weights=w)) <= 0.001 * (len(y) - 1):
        return y_mean
    return y_mean + (w * x) @ y[neighbors] / (w @ x**2) * (
        x0 - np.average(neighbors, weights=w)
    )


@parametrize_jobs(daily_orders_stl, on=["sample"])
def test_stl_matches_pointwise_loess(run, data):
    result = run.rows("day")
    y = (
        data.sql(DAILY)
        .set_index("day")
        .n.reindex(result.day, fill_value=0)
        .to_numpy(float)
    )
    trend, weights, n = np.zeros(len(y)), np.ones(len(y)), len(y)
    for iteration in range(32):
        detrended = y - trend
        cycle = pd.Series(
            [
                loess_at(detrended[t % 7 :: 7], weights[t % 7 :: 7], 7, t // 7)
                for t in range(-7, n + 7)
            ]
        )
        low_pass = (
            cycle.rolling(7).mean().rolling(7).mean().rolling(3).mean().to_numpy()[14:]
        )
        seasonal = cycle.to_numpy()[7:-7] - [
            loess_at(low_pass, np.ones(n), 9, t) for t in range(n)
        ]
        trend = np.array([loess_at(y - seasonal, weights, 15, t) for t in range(n)])
        if iteration % 2:
            abs_residuals = np.abs(y - trend - seasonal)
            weights = (
                np.maximum(1 - (abs_residuals / (6 * np.median(abs_residuals))) ** 2, 0)
                ** 2
            )
    assert_close(result.trend + result.seasonal + result.remainder, y)
    assert (
        max(
            np.abs(result.trend - trend).mean(),
            np.abs(result.seasonal - seasonal).mean(),
        )
        < 0.002 * y.mean()
    )


@parametrize_jobs(daily_orders_holiday_forecast)
def test_holiday_forecast(run, data):
    result = run.rows("day")
    counts = data.sql(DAILY)
    history = result.iloc[:-30]
    days = pd.to_datetime(result.day)
    assert (
        history.day.tolist() == counts.day.tolist()
        and (days.iloc[-1] - days.iloc[-31]).days == 30
    )
    assert_close(result.n_orders, [*counts.n, *[np.nan] * 30])
    assert_close(
        result.forecast, result.trend + result.weekly + result.yearly + result.holiday
    )
    assert_close(
        result.weekly, result.weekly.groupby(days.dt.weekday).transform("first")
    )
    assert_close(result.weekly.iloc[-7:].sum(), 0)
    holiday_names = result.day.map(
        lambda day: HOLIDAYS.get(str(day)) or HOLIDAYS.get(str(day)[5:])
    )
    assert (result.holiday[holiday_names.isna()] == 0).all() and result.holiday.groupby(
        holiday_names
    ).nunique().max() == 1
    assert (
        0.75
        < history.n_orders.between(history.band_low, history.band_high).mean()
        < 0.9
    )
    elapsed = (days.iloc[:-30] - days[0]).dt.days
    linear_trend = np.polyval(np.polyfit(elapsed, counts.n, 1), elapsed)
    assert ((history.forecast - counts.n) ** 2).sum() < (
        (linear_trend - counts.n) ** 2
    ).sum()
    assert 0.5 < result.forecast.iloc[-30:].mean() / counts.n.iloc[-30:].mean() < 1.5


def test_strong_holidays_include_only_large_synthetic_spike(spark, tmp_path):
    days = spark.range(730).selectExpr("date_add(DATE '2016-10-01', int(id)) AS day")
    demand_expr = "CASE right(string(day), 5) WHEN '12-25' THEN 300 WHEN '05-01' THEN 120 ELSE 100 END"
    orders = days.selectExpr(
        "day", f"explode(sequence(1, {demand_expr})) AS number"
    ).selectExpr(
        "concat_ws('/', day, number) AS order_id",
        "'delivered' AS order_status",
        "to_timestamp_ntz(day) AS order_purchase_timestamp",
    )
    orders.write.parquet(f"{tmp_path}/shop_orders.parquet")
    output = JobOutput(spark, f"{tmp_path}/report")
    daily_orders_holiday_forecast(spark, str(tmp_path), output)
    strong_holidays = to_sorted_pandas(output.read("strong_holidays"), "day")
    # Christmas 2016 falls before the start of the job's date range.
    assert strong_holidays.day.astype(str).tolist() == ["2017-12-25"]
    assert (
        strong_holidays.name == "Christmas"
    ).all() and strong_holidays.holiday.between(150, 210).all()
