SELECT part_id, horizon_days, forecast, DATE '2023-03-16' + horizon_days AS last_date
FROM entries WHERE model_name = 'challenger'
