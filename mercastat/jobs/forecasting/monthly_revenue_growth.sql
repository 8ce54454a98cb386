WITH totals AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start, round(sum(payment_value), 2) AS total
    FROM shop_orders JOIN order_payments USING (order_id)
    WHERE order_purchase_timestamp >= '2017-01-01' AND order_purchase_timestamp < '2018-09-01'
    GROUP BY month_start
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM totals
), months AS (
    SELECT month_start, coalesce(total, 0) AS revenue FROM calendar LEFT JOIN totals USING (month_start)
), compared AS (
    SELECT *, revenue / nullif(lag(revenue) OVER in_order, 0) AS ratio,
           (revenue + lag(revenue) OVER in_order + lag(revenue, 2) OVER in_order) / 3 AS rolling_mean
    FROM months WINDOW in_order AS (ORDER BY month_start)
)
SELECT month_start, revenue, ratio - 1 AS growth, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return, rolling_mean,
       (
           SELECT (arg_max(revenue, month_start) / nullif(arg_min(revenue, month_start), 0))
                  ^ (12 / nullif(count(*) - 1, 0)) - 1
           FROM months
       ) AS cagr
FROM compared
