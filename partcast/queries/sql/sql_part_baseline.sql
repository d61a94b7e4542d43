SELECT part_id,
    baseline_30d AS forecast_30d,
    baseline_60d AS forecast_60d,
    baseline_90d AS forecast_90d
FROM baseline SEMI JOIN pin_list USING (part_id)
