SELECT part_id, list_avg(amounts[-84:]) AS daily_rate,
    round_even(round(30 * daily_rate, 6), 0) + 0 AS forecast_30d,
    round_even(round(60 * daily_rate, 6), 0) + 0 AS forecast_60d,
    round_even(round(90 * daily_rate, 6), 0) + 0 AS forecast_90d
FROM series
