WITH rated AS (
    SELECT seller_id, review_score = 5 AS is_five_star
    FROM (SELECT order_id, arg_min(review_score, review_id) AS review_score FROM order_reviews GROUP BY order_id)
    JOIN (SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id FROM order_items GROUP BY order_id)
    USING (order_id)
), counts AS (
    SELECT seller_id, count(*) AS n_orders, count(*) FILTER (is_five_star) AS n_five_star,
           n_five_star / n_orders AS raw_rate, (SELECT avg(is_five_star::INTEGER) FROM rated) AS global_rate
    FROM rated GROUP BY seller_id
)
SELECT *, n_five_star + 10 * global_rate AS posterior_alpha,
       n_orders - n_five_star + 10 * (1 - global_rate) AS posterior_beta,
       posterior_alpha / (n_orders + 10) AS shrunk_rate
FROM counts
