WITH scored AS (
    SELECT DISTINCT *, date_trunc('month', txn_time)::DATE AS month_start
    FROM card_transactions WHERE model_score IS NOT NULL AND is_fraud IN (0, 1)
), areas AS (
    SELECT month_start, avg((sign(fraud.model_score - honest.model_score) + 1) / 2) AS auc
    FROM scored fraud JOIN scored honest USING (month_start)
    WHERE fraud.is_fraud = 1 AND honest.is_fraud = 0
    GROUP BY month_start
), months AS (
    SELECT month_start, count(*) AS n, count(*) FILTER (is_fraud = 1) AS n_fraud FROM scored GROUP BY month_start
)
SELECT *, if(auc < 0.75, 'retrain', 'monitor') AS action,
       printf('v%.1f', 1 + count(*) FILTER (auc < 0.75) OVER earlier / 10) AS version
FROM months LEFT JOIN areas USING (month_start)
WINDOW earlier AS (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
