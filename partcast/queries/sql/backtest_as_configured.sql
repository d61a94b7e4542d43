WITH cohort AS (SELECT pick_order, part_id, pinned FROM draw WHERE pick_order <= 11),
guesses AS (
    SELECT part_id,
        list_sum(daily_values[:30])::DOUBLE AS forecast_30d,
        list_sum(daily_values[:60])::DOUBLE AS forecast_60d,
        list_sum(daily_values[:90])::DOUBLE AS forecast_90d
    FROM random_paths
),
contest AS (
    SELECT * FROM entries WHERE model_name = 'baseline'
    UNION ALL
    SELECT 'challenger', part_id, unnest([30, 60, 90]),
        unnest([forecast_30d, forecast_60d, forecast_90d])
    FROM guesses
),
scores AS (
    SELECT model_name,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM contest JOIN outcomes USING (part_id, horizon_days) JOIN cohort USING (part_id)
    GROUP BY model_name, horizon_days
)
SELECT *, if(r2_baseline > r2_challenger, 'baseline', 'challenger') AS winner
FROM (
    SELECT *,
        (SELECT avg(r2) FROM scores WHERE model_name = 'baseline') AS r2_baseline,
        (SELECT avg(r2) FROM scores WHERE model_name = 'challenger') AS r2_challenger
    FROM cohort LEFT JOIN actuals USING (part_id) LEFT JOIN guesses USING (part_id)
)
