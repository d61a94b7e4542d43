SELECT * EXCLUDE (stored_at) FROM stored_forecasts
