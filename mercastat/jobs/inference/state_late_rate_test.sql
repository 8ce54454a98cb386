WITH deliveries AS (
    SELECT customer_state, order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM shop_orders JOIN shop_customers USING (customer_id)
), states AS (
    SELECT customer_state, count(is_late) AS n_orders, count(*) FILTER (is_late) AS n_late,
           avg(is_late::INTEGER) AS late_rate,
           1.959963984540054 * sqrt(late_rate * (1 - late_rate) / n_orders) AS margin
    FROM (VALUES ('SP'), ('RJ')) compared(customer_state) LEFT JOIN deliveries USING (customer_state)
    GROUP BY customer_state
), test AS (
    SELECT (sp.n_late + rj.n_late) / (sp.n_orders + rj.n_orders) AS pooled,
           (sp.late_rate - rj.late_rate)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / sp.n_orders + 1 / rj.n_orders)), 0) AS z_stat
    FROM states sp JOIN states rj ON sp.customer_state = 'SP' AND rj.customer_state = 'RJ'
)
SELECT customer_state, n_orders, n_late, late_rate,
       late_rate - least(margin, late_rate) AS ci_low, late_rate + least(margin, 1 - late_rate) AS ci_high, z_stat,
       -- Craig's integral for the two-sided normal tail.
       list_avg([exp(-0.5 * (z_stat / sin((i + 0.5) * pi() / 40000)) ^ 2) FOR i IN range(20000)]) AS p_value,
       p_value < 0.05 AS significant
FROM states, test
