WITH known AS (
    SELECT *, max(order_purchase_timestamp) OVER () AS cutoff FROM shop_orders JOIN shop_customers USING (customer_id)
), waits AS (
    SELECT customer_state, order_delivered_customer_date IS NOT NULL AS is_event,
           date_diff('second', order_purchase_timestamp, coalesce(order_delivered_customer_date, cutoff)) AS wait
    FROM known WHERE order_status != 'canceled' AND customer_state IN ('SP', 'RJ', 'AM')
), endings AS (
    SELECT customer_state, wait AS duration_seconds,
           sum(count(*)) OVER (PARTITION BY customer_state ORDER BY wait DESC)::BIGINT AS at_risk,
           count(*) FILTER (is_event) AS n_events, count(*) FILTER (NOT is_event) AS n_censored
    FROM waits WHERE wait > 0 AND wait <= 100 * 86400 GROUP BY customer_state, wait
), curve AS (
    SELECT *, product(1 - n_events / at_risk) OVER so_far AS survival,
           sum(n_events / nullif(at_risk * (at_risk - n_events), 0)) OVER so_far AS greenwood
    FROM endings WINDOW so_far AS (PARTITION BY customer_state ORDER BY duration_seconds)
), widths AS (
    SELECT *, 1.959963984540054 * sqrt(greenwood) / -ln(nullif(nullif(survival, 0), 1)) AS width FROM curve
)
SELECT * EXCLUDE (greenwood, width), survival ^ exp(width) AS ci_low, survival ^ exp(-width) AS ci_high,
       min(duration_seconds) FILTER (survival <= 0.5 + 1e-10) OVER (PARTITION BY customer_state) / 86400 AS median_days
FROM widths
