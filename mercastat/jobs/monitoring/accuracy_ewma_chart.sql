WITH daily AS (
    SELECT txn_time::DATE AS day, count(*) AS n, avg(((model_score >= 0.5) = (is_fraud = 1))::INTEGER) AS accuracy,
           row_number() OVER (ORDER BY day) AS place
    FROM (SELECT DISTINCT * FROM card_transactions WHERE model_score IS NOT NULL AND is_fraud IN (0, 1))
    GROUP BY day
), smoothed AS (
    SELECT today.day, today.n, today.accuracy,
           sum(past.accuracy * (9 / 11) ^ (today.place - past.place))
           / sum((9 / 11) ^ (today.place - past.place)) AS ewma
    FROM daily today JOIN daily past ON past.place <= today.place
    GROUP BY today.day, today.n, today.accuracy
), limits AS (
    SELECT avg(accuracy) AS center, center - 3 * stddev_samp(accuracy) AS lower_limit,
           center + 3 * stddev_samp(accuracy) AS upper_limit
    FROM daily WHERE place <= 20
)
SELECT *, coalesce(ewma < lower_limit - 1e-12, false) AS is_alarm FROM smoothed, limits
