WITH people AS (
    SELECT round(sum(coalesce(payment_value, 0)), 2) AS spend
    FROM order_payments JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    GROUP BY customer_unique_id
    HAVING spend > 0
), ranked AS (
    SELECT spend, row_number() OVER (ORDER BY spend) AS place, count(*) OVER () AS n FROM people
), middle AS (
    SELECT avg(spend) AS trimmed, min(spend) AS low, max(spend) AS high
    FROM ranked WHERE place > n // 20 AND place <= n - n // 20
)
SELECT count(*) AS n_people, avg(spend) AS mean, median(spend) AS median, any_value(trimmed) AS trimmed_mean,
       avg(least(greatest(spend, low), high)) AS winsorized_mean, exp(avg(ln(spend))) AS geometric_mean
FROM people, middle
