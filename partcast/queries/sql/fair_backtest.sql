WITH known AS (
    SELECT part_id FROM qualifying
    WHERE process_date BETWEEN DATE '2021-06-14' AND DATE '2023-03-16'
    GROUP BY part_id HAVING count(*) >= 50
),
means AS (
    SELECT model_name, part_id, horizon_days, avg(forecast) AS forecast
    FROM entries SEMI JOIN known USING (part_id) GROUP BY model_name, part_id, horizon_days
    QUALIFY count(*) OVER (PARTITION BY part_id, horizon_days) = 2
),
contest AS (
    SELECT means.*, coalesce(actual, 0) AS actual
    FROM means LEFT JOIN all_outcomes USING (part_id, horizon_days)
)
SELECT
    coalesce(max(n_rows), 0) AS n_parts,
    avg(r2) FILTER (model_name = 'baseline') AS r2_baseline,
    avg(r2) FILTER (model_name = 'challenger') AS r2_challenger,
    if(r2_baseline > r2_challenger, 'baseline', 'challenger') AS winner
FROM (
    SELECT model_name, count(*) AS n_rows,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM contest
    GROUP BY model_name, horizon_days
)
