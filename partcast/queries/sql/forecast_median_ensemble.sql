WITH medians AS (
    SELECT part_id, step, count(*)::INT AS n_models, median(coalesce(daily_values[step], 0)) AS x
    FROM (SELECT part_id, daily_values[:90] AS daily_values, unnest(range(1, 91)) AS step
        FROM current_paths)
    GROUP BY part_id, step
)
SELECT part_id, n_models,
    round_even(round(sum(x) FILTER (step <= 30), 6), 0) + 0 AS forecast_30d,
    round_even(round(sum(x) FILTER (step <= 60), 6), 0) + 0 AS forecast_60d,
    round_even(round(sum(x) FILTER (step <= 90), 6), 0) + 0 AS forecast_90d
FROM medians GROUP BY part_id, n_models
