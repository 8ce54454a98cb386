WITH ranked AS (
    SELECT review_score = 1 AS is_one, amount,
           rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2 AS place
    FROM (SELECT order_id, round(sum(coalesce(payment_value, 0)), 2) AS amount FROM order_payments GROUP BY order_id)
    JOIN (SELECT order_id, arg_min(review_score, review_id) AS review_score FROM order_reviews GROUP BY order_id)
    USING (order_id)
    WHERE review_score IN (1, 5)
), test AS (
    SELECT count(*) FILTER (is_one) AS n_one, count(*) FILTER (NOT is_one) AS n_five,
           median(amount) FILTER (is_one) AS median_one, median(amount) FILTER (NOT is_one) AS median_five,
           sum(if(is_one, place, 0)) - n_one * (n_one + 1) / 2 AS u_stat,
           (abs(u_stat - n_one * n_five / 2) - 0.5)
           / nullif(sqrt(n_one * n_five / count(*) * var_samp(place)), 0) AS z_stat
    FROM ranked
)
SELECT *,
       -- Craig's integral for the two-sided normal tail.
       list_avg([exp(-0.5 * (if(z_stat < 0, 0, z_stat) / sin((i + 0.5) * pi() / 40000)) ^ 2) FOR i IN range(20000)])
           AS p_value,
       p_value < 0.05 AS significant
FROM test
