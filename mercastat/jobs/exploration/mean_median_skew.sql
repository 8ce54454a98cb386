WITH metrics AS (
    SELECT 'product_weight_g' AS metric, product_weight_g AS x FROM products
    UNION ALL SELECT 'price', price FROM order_items
    UNION ALL SELECT 'freight_value', freight_value FROM order_items
    UNION ALL SELECT 'payment_value', payment_value FROM order_payments
), centers AS (
    SELECT metric, count(x) AS n, avg(x) AS mean, median(x) AS median FROM metrics GROUP BY metric
)
SELECT metric, n, mean, median,
       avg((x - mean) ^ 3) / avg((x - mean) ^ 2) ^ 1.5 AS skewness,
       avg((x <= mean)::INTEGER) AS share_up_to_mean,
       avg(abs(x - mean)) AS mae_mean,
       avg(abs(x - median)) AS mae_median
FROM metrics JOIN centers USING (metric)
GROUP BY metric, n, mean, median
