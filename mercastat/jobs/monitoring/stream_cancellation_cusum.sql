WITH RECURSIVE canceled AS (
    SELECT order_id, customer_state, order_purchase_timestamp::DATE AS day
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'canceled' AND day BETWEEN '2018-01-01' AND '2018-04-30'
), calendar AS (
    SELECT DISTINCT customer_state, unnest(range(DATE '2018-01-01', DATE '2018-05-01', INTERVAL 1 DAY))::DATE AS day
    FROM canceled
), counts AS (
    SELECT customer_state, day, count(order_id) AS n_canceled
    FROM calendar LEFT JOIN canceled USING (customer_state, day)
    GROUP BY customer_state, day
), chart AS (
    SELECT customer_state, min(day) AS day, arg_min(n_canceled, day) AS n_canceled, avg(n_canceled) AS baseline_mean,
           stddev_samp(n_canceled) AS baseline_sd, 0::DOUBLE AS cusum
    FROM counts WHERE day < '2018-02-01' GROUP BY customer_state
    UNION ALL
    SELECT counts.*, baseline_mean, baseline_sd,
           greatest(0, cusum + counts.n_canceled - baseline_mean - 0.5 * baseline_sd)
    FROM chart JOIN counts ON counts.customer_state = chart.customer_state AND counts.day = chart.day + 1
)
SELECT *, cusum > 3 * baseline_sd AS is_alarm FROM chart
