WITH scores AS (
    SELECT order_id, arg_min(review_score, review_id) AS review_score FROM order_reviews GROUP BY order_id
), observations AS (
    SELECT row_number() OVER () AS id, price, freight_value, payment_value,
           payment_installments::DOUBLE AS payment_installments, review_score::DOUBLE AS review_score
    FROM order_items JOIN order_payments USING (order_id) JOIN scores USING (order_id)
    WHERE price + freight_value + payment_value + payment_installments IS NOT NULL
), metrics AS MATERIALIZED (
    UNPIVOT observations ON COLUMNS(* EXCLUDE (id)) INTO NAME metric VALUE x
)
SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS n, corr(a.x, b.x) AS pearson
FROM metrics a JOIN metrics b USING (id)
GROUP BY a.metric, b.metric
