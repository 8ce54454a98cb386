WITH inputs AS (
    UNPIVOT (SELECT DISTINCT txn_id, date_trunc('month', txn_time)::DATE AS seen, v1, v2, amount FROM card_transactions)
    ON v1, v2, amount INTO NAME feature VALUE x
), months AS (
    SELECT DISTINCT feature, seen AS month_start FROM inputs WHERE seen >= '2017-02-01'
), steps AS (
    SELECT feature, month_start, count(*) FILTER (seen != month_start) OVER so_far AS base,
           count(*) FILTER (seen = month_start) OVER so_far AS later,
           count(*) FILTER (seen != month_start) OVER test AS n_baseline,
           count(*) FILTER (seen = month_start) OVER test AS n_current
    FROM months JOIN inputs USING (feature) WHERE seen = month_start OR seen < '2017-02-01'
    WINDOW test AS (PARTITION BY feature, month_start), so_far AS (PARTITION BY feature, month_start ORDER BY x)
), gaps AS (
    SELECT feature, month_start, n_baseline, n_current,
           max(abs(base / nullif(n_baseline, 0) - later / n_current)) AS ks_stat,
           ks_stat * sqrt(n_baseline * n_current / (n_baseline + n_current)) AS scaled
    FROM steps GROUP BY feature, month_start, n_baseline, n_current
)
SELECT * EXCLUDE (scaled),
       2 * list_sum([(-1) ^ (k - 1) * exp(-2 * (k * scaled) ^ 2) FOR k IN range(1, 999)]) AS p_value,
       p_value < 0.05 AS is_drift
FROM gaps
