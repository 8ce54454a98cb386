WITH counts AS (
    SELECT customer_state, (order_purchase_timestamp::DATE - DATE '2017-01-02') // 7 AS t, count(*) AS n
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_purchase_timestamp::DATE BETWEEN '2017-01-02' AND '2018-07-29'
    GROUP BY customer_state, t
), weeks AS (
    SELECT customer_state, t, coalesce(n, 0) AS x
    FROM (SELECT DISTINCT customer_state, unnest(range(82)) AS t FROM counts) LEFT JOIN counts USING (customer_state, t)
), trends AS (
    SELECT *, x - lag(x) OVER w AS change,
           (lag(x, 2) OVER w / 2 + lag(x) OVER w + x + lead(x) OVER w + lead(x, 2) OVER w / 2) / 4 AS trend
    FROM weeks WINDOW w AS (PARTITION BY customer_state ORDER BY t)
), phases AS (
    SELECT customer_state AS state, t % 4 AS phase,
           avg(x - trend) - avg(avg(x - trend)) OVER (PARTITION BY customer_state) AS seasonal
    FROM trends GROUP BY customer_state, phase
)
SELECT customer_state, DATE '2017-01-08' + 7 * t::INTEGER AS week_end, x AS n_orders, change, trend, seasonal,
       x - trend - seasonal AS remainder
FROM trends JOIN phases ON state = customer_state AND phase = t % 4
