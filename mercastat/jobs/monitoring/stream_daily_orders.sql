SELECT order_purchase_timestamp::DATE AS day, order_status, count(*) AS n_orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY day, order_status
