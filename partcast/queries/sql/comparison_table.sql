SELECT * FROM actuals JOIN baseline USING (part_id) JOIN challenger_forecasts USING (part_id)
