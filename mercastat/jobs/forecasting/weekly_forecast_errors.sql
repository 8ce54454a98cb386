WITH counts AS (
    SELECT date_trunc('week', order_purchase_timestamp)::DATE + 6 AS week_end, count(*) AS n
    FROM shop_orders
    WHERE order_purchase_timestamp BETWEEN TIMESTAMP '2017-03-01' AND TIMESTAMP '2018-07-01'
    GROUP BY week_end
), calendar AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM counts
), paired AS (
    SELECT week_end, coalesce(n, 0) AS actual, lag(coalesce(n, 0)) OVER (ORDER BY week_end) AS forecast
    FROM calendar LEFT JOIN counts USING (week_end)
), errors AS (
    SELECT *, abs(actual - forecast) AS abs_error, 100 * abs_error / nullif(actual, 0) AS pct_error,
           200 * abs_error / nullif(actual + forecast, 0) AS sym_pct_error
    FROM paired WHERE forecast IS NOT NULL ORDER BY week_end DESC LIMIT 20
)
SELECT *, avg(abs_error) OVER () AS mae, sqrt(avg(abs_error ^ 2) OVER ()) AS rmse,
       avg(pct_error) OVER () AS mape, avg(sym_pct_error) OVER () AS smape
FROM errors
