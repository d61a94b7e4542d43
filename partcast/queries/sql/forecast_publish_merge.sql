SELECT * EXCLUDE (stored_at), 'kept' AS row_state
FROM stored_forecasts ANTI JOIN challenger_forecasts ON group_by_value = part_id
UNION ALL
SELECT *, if(part_id IN (SELECT group_by_value FROM stored_forecasts), 'updated', 'inserted')
FROM challenger_forecasts
