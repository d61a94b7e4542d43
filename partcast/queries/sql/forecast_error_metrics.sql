SELECT model_name, horizon_days, count(actual) AS n_rows,
    avg(forecast - actual) AS bias,
    avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse,
    if(sum(abs(actual)) >= 1e-9, sum(abs(forecast - actual)) / sum(abs(actual)), NULL) AS wape
FROM report_lines LEFT JOIN scored USING (model_name, horizon_days)
GROUP BY model_name, horizon_days
