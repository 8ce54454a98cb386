WITH once AS (
    SELECT DISTINCT basket_id, experiment, created_at::DATE AS day, arm, converted FROM baskets
    WHERE experiment IS NOT NULL AND arm IN ('A', 'B') AND converted IS NOT NULL
), looks AS (
    SELECT experiment, today.day, count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
           count(*) FILTER (arm = 'A' AND converted) AS converted_a,
           count(*) FILTER (arm = 'B' AND converted) AS converted_b,
           converted_a / nullif(n_a, 0) AS rate_a, converted_b / nullif(n_b, 0) AS rate_b,
           (rate_a - rate_b) * sqrt(n_a * n_b / count(*)) / nullif(stddev_pop(converted::INTEGER), 0) AS z_stat
    FROM (SELECT DISTINCT experiment, day FROM once) today JOIN once USING (experiment)
    WHERE once.day <= today.day
    GROUP BY experiment, today.day
), tests AS (
    -- Craig's integral for the two-sided normal tail.
    SELECT *, list_avg([exp(-0.5 * (z_stat / sin((i + 0.5) * pi() / 40000)) ^ 2) FOR i IN range(20000)]) AS p_value
    FROM looks
)
SELECT *, coalesce(day = min(day) FILTER (p_value < 0.05) OVER (PARTITION BY experiment), false) AS is_first_significant
FROM tests
