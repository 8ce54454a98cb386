WITH rows_as_json AS (
    SELECT 'shop_orders' AS table_name, to_json(t) AS fields FROM shop_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
    UNION ALL SELECT 'order_payments', to_json(t) FROM order_payments t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM order_reviews t
    UNION ALL SELECT 'products', to_json(t) FROM products t
), gaps AS (
    SELECT table_name, json_keys(fields) AS names, [(fields ->> name) IS NULL FOR name IN names] AS is_null
    FROM rows_as_json
), cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(is_null) AS is_missing,
           NOT list_contains(is_null, true) AS is_complete
    FROM gaps
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
       n_missing / n_rows AS missing_share, count(*) FILTER (is_complete) AS n_complete_rows
FROM cells
GROUP BY table_name, column_name
