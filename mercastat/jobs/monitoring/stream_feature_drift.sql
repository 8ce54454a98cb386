WITH inputs AS (
    SELECT DISTINCT txn_id, v1, if(txn_time >= '2017-02-01', date_trunc('week', txn_time)::DATE + 6, NULL) AS seen
    FROM card_transactions WHERE v1 IS NOT NULL
), steps AS (
    SELECT week_end, count(*) FILTER (seen IS NULL) OVER so_far AS base, count(seen) OVER so_far AS later,
           count(*) FILTER (seen IS NULL) OVER test AS n_baseline, count(seen) OVER test AS n_current
    FROM (SELECT DISTINCT seen AS week_end FROM inputs WHERE seen IS NOT NULL)
    JOIN inputs ON seen = week_end OR seen IS NULL
    WINDOW test AS (PARTITION BY week_end), so_far AS (PARTITION BY week_end ORDER BY v1)
), gaps AS (
    SELECT week_end, n_baseline, n_current, max(abs(base / nullif(n_baseline, 0) - later / n_current)) AS ks_stat,
           ks_stat * sqrt(n_baseline * n_current / (n_baseline + n_current)) AS scaled
    FROM steps GROUP BY week_end, n_baseline, n_current
)
SELECT * EXCLUDE (scaled),
       2 * list_sum([(-1) ^ (k - 1) * exp(-2 * (k * scaled) ^ 2) FOR k IN range(1, 999)]) AS p_value,
       p_value < 0.05 AS is_drift
FROM gaps
