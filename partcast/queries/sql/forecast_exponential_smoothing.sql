SELECT part_id, if(abs(level) <= 1e-9, 0, level) AS daily_rate,
    round_even(round(30 * level, 6), 0) + 0 AS forecast_30d,
    round_even(round(60 * level, 6), 0) + 0 AS forecast_60d,
    round_even(round(90 * level, 6), 0) + 0 AS forecast_90d
FROM (
    SELECT part_id,
        list_reduce(amounts, lambda l, x: 0.98 * l + 0.02 * x, list_avg(amounts[:28])) AS level
    FROM series
)
