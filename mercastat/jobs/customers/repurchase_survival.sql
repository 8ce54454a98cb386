WITH people AS (
    SELECT list(order_purchase_timestamp::DATE ORDER BY order_purchase_timestamp) AS dates
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY customer_unique_id
), waits AS (
    SELECT (coalesce(dates[2], max(dates[-1]) OVER ()) - dates[1])::INTEGER AS duration_days, len(dates) > 1 AS is_event
    FROM people
), endings AS (
    SELECT duration_days, sum(count(*)) OVER (ORDER BY duration_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (is_event) AS n_events, count(*) FILTER (NOT is_event) AS n_censored
    FROM waits WHERE duration_days > 0 GROUP BY duration_days
), curve AS (
    SELECT *, product(1 - n_events / at_risk) OVER so_far AS survival,
           sum(n_events / nullif(at_risk * (at_risk - n_events), 0)) OVER so_far AS greenwood
    FROM endings WINDOW so_far AS (ORDER BY duration_days)
), widths AS (
    SELECT *, 1.959963984540054 * sqrt(greenwood) / -ln(nullif(nullif(survival, 0), 1)) AS width FROM curve
)
SELECT * EXCLUDE (greenwood, width), survival ^ exp(width) AS ci_low, survival ^ exp(-width) AS ci_high FROM widths
