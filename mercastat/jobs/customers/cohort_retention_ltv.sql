WITH payments AS (
    SELECT customer_unique_id, payment_value, date_trunc('month', order_purchase_timestamp)::DATE AS bought,
           min(bought) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM shop_orders JOIN shop_customers USING (customer_id) JOIN order_payments USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, bought)::INTEGER AS month_index,
           count(DISTINCT customer_unique_id) AS active_people, round(sum(coalesce(payment_value, 0)), 2) AS revenue
    FROM payments WHERE year(cohort_month) = 2017
    GROUP BY cohort_month, month_index
), sizes AS (
    SELECT cohort_month, active_people AS cohort_size FROM cells WHERE month_index = 0
)
SELECT cohort_month, month_index, active_people, cohort_size, 100 * active_people / cohort_size AS retention_percent,
       revenue, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_index) / cohort_size AS cumulative_ltv
FROM cells JOIN sizes USING (cohort_month)
