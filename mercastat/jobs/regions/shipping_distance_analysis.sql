WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(avg(geolocation_lat)) AS lat,
           radians(avg(geolocation_lng)) AS lng
    FROM geolocation GROUP BY prefix
), parcels AS (
    SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id,
           round(sum(coalesce(freight_value, 0)), 2) AS freight
    FROM order_items GROUP BY order_id
), trips AS (
    SELECT coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late, freight,
           2 * 6371 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2
           )) AS km
    FROM shop_orders JOIN parcels USING (order_id) JOIN sellers USING (seller_id)
    JOIN shop_customers USING (customer_id)
    JOIN places a ON a.prefix = seller_zip_code_prefix JOIN places b ON b.prefix = customer_zip_code_prefix
    WHERE order_delivered_customer_date IS NOT NULL AND km < 4000 AND freight < 200
)
SELECT is_late, count(*) AS n_orders, median(km) AS median_km, avg(km) AS mean_km,
       (SELECT regr_slope(freight, km) FROM trips) AS freight_per_km,
       (SELECT regr_intercept(freight, km) FROM trips) AS base_freight
FROM trips
GROUP BY is_late
