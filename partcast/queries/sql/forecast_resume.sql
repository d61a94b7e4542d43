SELECT part_id,
    round_even(round(30 * list_avg(amounts), 6), 0) + 0 AS forecast_30d,
    round_even(round(60 * list_avg(amounts), 6), 0) + 0 AS forecast_60d,
    round_even(round(90 * list_avg(amounts), 6), 0) + 0 AS forecast_90d
FROM series
