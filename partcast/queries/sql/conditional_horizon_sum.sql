SELECT * FROM all_actuals
