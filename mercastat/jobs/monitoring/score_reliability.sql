WITH scored AS (
    SELECT DISTINCT * FROM card_transactions WHERE model_score BETWEEN 0 AND 1 AND is_fraud IN (0, 1)
)
SELECT list_min([b FOR b IN range(1, 11) IF model_score <= b / 10])::INTEGER AS bin, count(*) AS n,
       avg(model_score) AS mean_score, avg(is_fraud) AS observed_rate,
       (SELECT avg((model_score - is_fraud) ^ 2) FROM scored) AS brier
FROM scored
GROUP BY bin
