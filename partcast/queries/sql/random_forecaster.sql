SELECT *,
    list_sum(daily_values[:30])::DOUBLE AS forecast_30d,
    list_sum(daily_values[:60])::DOUBLE AS forecast_60d,
    list_sum(daily_values[:90])::DOUBLE AS forecast_90d
FROM random_paths
