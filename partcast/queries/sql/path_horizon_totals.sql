SELECT submission_id, model_name, part_id, len(daily_values)::INT AS n_values, usable,
    totals[1] AS forecast_30d, totals[2] AS forecast_60d, totals[3] AS forecast_90d
FROM checked_paths
