SELECT model_name, horizon_days, r2 FROM path_scores
