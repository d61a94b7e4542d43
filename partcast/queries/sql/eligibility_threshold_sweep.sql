WITH admitted AS (
    SELECT min_movements, part_id
    FROM (SELECT unnest([1, 10, 25, 50, 100, 250, 1000]) AS min_movements)
    LEFT JOIN counts ON n_movements >= min_movements
),
scores AS (
    SELECT min_movements, model_name,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM entries JOIN all_outcomes USING (part_id, horizon_days) JOIN admitted USING (part_id)
    GROUP BY min_movements, model_name, horizon_days
)
SELECT min_movements, n_eligible,
    avg(r2) FILTER (model_name = 'baseline') AS r2_baseline,
    avg(r2) FILTER (model_name = 'challenger') AS r2_challenger,
    if(r2_baseline > r2_challenger, 'baseline', 'challenger') AS winner
FROM (SELECT min_movements, count(part_id) AS n_eligible FROM admitted GROUP BY min_movements)
LEFT JOIN scores USING (min_movements)
GROUP BY min_movements, n_eligible
