WITH totals AS (
    SELECT order_id, coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late,
           round(sum(coalesce(price, 0)), 2) AS price, round(sum(coalesce(freight_value, 0)), 2) AS freight,
           sum(coalesce(product_weight_g, 0)) AS weight_g,
           sum(coalesce(product_length_cm * product_height_cm * product_width_cm, 0)) AS volume_cm3,
           hour(order_purchase_timestamp)::INTEGER AS own_hour, isodow(order_purchase_timestamp) > 5 AS own_weekend
    FROM shop_orders JOIN order_items USING (order_id) LEFT JOIN products USING (product_id)
    GROUP BY order_id, is_late, order_purchase_timestamp
), filled AS (
    SELECT * EXCLUDE (own_hour, own_weekend), coalesce(freight / nullif(price + 0.01, 0), 0) AS freight_ratio,
           coalesce(own_hour, (SELECT own_hour FROM totals GROUP BY 1 ORDER BY count(own_hour) DESC, 1 LIMIT 1), 0)
               AS purchase_hour,
           coalesce(own_weekend, (SELECT avg(own_weekend::INTEGER) > 0.5 FROM totals), false) AS is_weekend
    FROM totals
)
SELECT *,
       [
           coalesce((price - avg(price) OVER ()) / nullif(stddev_pop(price) OVER (), 0), 0),
           coalesce((freight - avg(freight) OVER ()) / nullif(stddev_pop(freight) OVER (), 0), 0),
           coalesce((weight_g - avg(weight_g) OVER ()) / nullif(stddev_pop(weight_g) OVER (), 0), 0),
           coalesce((volume_cm3 - avg(volume_cm3) OVER ()) / nullif(stddev_pop(volume_cm3) OVER (), 0), 0),
           coalesce((freight_ratio - avg(freight_ratio) OVER ()) / nullif(stddev_pop(freight_ratio) OVER (), 0), 0)
       ]
       || [(purchase_hour = h)::DOUBLE FOR h IN range(24)]
       || [(NOT is_weekend)::DOUBLE, is_weekend::DOUBLE] AS features,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_late)) AS class_weight
FROM filled
