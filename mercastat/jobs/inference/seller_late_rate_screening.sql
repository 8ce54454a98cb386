WITH counts AS (
    SELECT seller_id, count(*) AS n_orders,
           count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS n_late
    FROM shop_orders
    JOIN (SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id FROM order_items GROUP BY order_id)
    USING (order_id)
    WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
    GROUP BY seller_id
), tests AS (
    SELECT counts.*, n_late / n_orders AS late_rate, (late - n_late) / nullif(n - n_orders, 0) AS other_rate,
           (late_rate - other_rate)
           / nullif(sqrt(late / n * (1 - late / n) * (1 / n_orders + 1 / nullif(n - n_orders, 0))), 0) AS z_stat,
           -- Craig's integral for the two-sided normal tail.
           list_avg([exp(-0.5 * (z_stat / sin((i + 0.5) * pi() / 40000)) ^ 2) FOR i IN range(20000)]) AS p_value
    FROM counts, (SELECT sum(n_orders) AS n, sum(n_late) AS late FROM counts)
    WHERE n_orders >= 30
), scaled AS (
    SELECT *, p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value) AS step FROM tests
), adjusted AS (
    SELECT * EXCLUDE (step), min(step) OVER (ORDER BY p_value DESC NULLS FIRST) AS fdr_p FROM scaled
)
SELECT *, CASE WHEN fdr_p <= 0.05 THEN if(z_stat > 0, 'worse', 'better') ELSE 'unclear' END AS verdict FROM adjusted
