-- Every stored forecast of named parts.
--   :stored_forecasts   name of the table of stored forecasts
--   :part_ids           array of part ids
SELECT
    group_by_value AS part_id,
    prediction_1_value AS forecast_30d,
    prediction_2_value AS forecast_60d,
    prediction_3_value AS forecast_90d
FROM IDENTIFIER(:stored_forecasts)
WHERE group_by_value BETWEEN array_min(:part_ids) AND array_max(:part_ids)
    AND array_contains(CAST(:part_ids AS ARRAY<STRING>), group_by_value)
