SELECT * FROM actuals JOIN challenger_forecasts USING (part_id)
