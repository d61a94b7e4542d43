WITH covered AS (SELECT DISTINCT model_name, part_id FROM scored),
overall AS (
    SELECT model_name, horizon_days,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM scored GROUP BY model_name, horizon_days
),
remaining AS (
    SELECT model_name, covered.part_id, horizon_days,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM covered JOIN scored USING (model_name)
    WHERE covered.part_id <> scored.part_id
    GROUP BY model_name, covered.part_id, horizon_days
)
SELECT model_name, part_id, avg(overall.r2) AS score_all, avg(remaining.r2) AS score_without
FROM covered JOIN overall USING (model_name)
LEFT JOIN remaining USING (model_name, part_id, horizon_days)
GROUP BY model_name, part_id
