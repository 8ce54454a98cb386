WITH deliveries AS (
    SELECT customer_state, date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS wait
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE wait > 0 AND wait <= 60 * 86400
), boxes AS (
    SELECT customer_state, quantile_cont(wait, [0.25, 0.5, 0.75]) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM deliveries GROUP BY customer_state
)
SELECT customer_state, count(*) AS n_orders, q[1] / 86400 AS p25, q[2] / 86400 AS median, q[3] / 86400 AS p75,
       min(wait) FILTER (wait >= low) / 86400 AS whisker_low, max(wait) FILTER (wait <= high) / 86400 AS whisker_high,
       count(*) FILTER (wait < low) AS n_below, count(*) FILTER (wait > high) AS n_above
FROM deliveries JOIN boxes USING (customer_state)
GROUP BY customer_state, q
