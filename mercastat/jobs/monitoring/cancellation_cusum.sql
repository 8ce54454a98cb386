WITH RECURSIVE counts AS (
    SELECT midnight::DATE AS day, count(order_id) AS n_canceled
    FROM range(DATE '2018-01-01', DATE '2018-05-01', INTERVAL 1 DAY) calendar(midnight)
    LEFT JOIN shop_orders ON order_purchase_timestamp::DATE = midnight::DATE AND order_status = 'canceled'
    GROUP BY midnight
), chart AS (
    SELECT min(day) AS day, arg_min(n_canceled, day) AS n_canceled, avg(n_canceled) AS baseline_mean,
           stddev_samp(n_canceled) AS baseline_sd, 0::DOUBLE AS cusum
    FROM counts WHERE day < '2018-02-01'
    UNION ALL
    SELECT counts.day, counts.n_canceled, baseline_mean, baseline_sd,
           greatest(0, cusum + counts.n_canceled - baseline_mean - 0.5 * baseline_sd)
    FROM chart JOIN counts ON counts.day = chart.day + 1
)
SELECT *, cusum > 3 * baseline_sd AS is_alarm,
       coalesce(day = min(day) FILTER (cusum > 3 * baseline_sd) OVER (), false) AS is_change_point
FROM chart
