WITH contest AS (
    SELECT * FROM entries WHERE model_name = 'baseline'
    UNION ALL
    SELECT 'challenger', part_id, unnest([30, 60, 90]),
        unnest([forecast_30d, forecast_60d, forecast_90d])
    FROM repeated
)
SELECT
    coalesce(max(n_rows) FILTER (model_name = 'baseline'), 0) AS n_baseline,
    coalesce(max(n_rows) FILTER (model_name = 'challenger'), 0) AS n_challenger,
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
    FROM contest JOIN outcomes USING (part_id, horizon_days)
    GROUP BY model_name, horizon_days
)
