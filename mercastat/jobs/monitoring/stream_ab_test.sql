WITH standings AS (
    SELECT experiment, count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
           count(*) FILTER (arm = 'A' AND converted) AS converted_a,
           count(*) FILTER (arm = 'B' AND converted) AS converted_b,
           max(created_at) AS last_basket,
           converted_a / nullif(n_a, 0) - converted_b / nullif(n_b, 0) AS rate_difference,
           rate_difference * sqrt(n_a * n_b / count(*)) / nullif(stddev_pop(converted::INTEGER), 0) AS z_stat
    FROM (SELECT DISTINCT ON (basket_id) * FROM baskets)
    WHERE experiment IS NOT NULL AND arm IN ('A', 'B') AND converted IS NOT NULL
    GROUP BY experiment
)
-- Craig's integral for the two-sided normal tail.
SELECT *, list_avg([exp(-0.5 * (z_stat / sin((i + 0.5) * pi() / 40000)) ^ 2) FOR i IN range(20000)]) AS p_value,
       p_value < 0.05 AS significant
FROM standings
