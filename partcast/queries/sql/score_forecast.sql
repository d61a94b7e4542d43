SELECT *, avg(r2) OVER (PARTITION BY model_name) AS score
FROM (
    SELECT model_name, horizon_days, count(actual) AS n_rows,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM report_lines LEFT JOIN scored USING (model_name, horizon_days)
    GROUP BY model_name, horizon_days
)
