WITH versions AS (
    SELECT 'paths' AS source_name, model_name, part_id, totals FROM checked_paths
    UNION ALL
    SELECT 'stored', 'baseline', part_id, [baseline_30d, baseline_60d, baseline_90d] FROM baseline
    UNION ALL
    SELECT 'totals', 'challenger', part_id, [forecast_30d, forecast_60d, forecast_90d]
    FROM challenger_forecasts
)
SELECT * EXCLUDE (totals), unnest([30, 60, 90]) AS horizon_days, unnest(totals) AS forecast
FROM versions
