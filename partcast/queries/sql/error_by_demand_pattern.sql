WITH classes AS (
    SELECT part_id,
        CASE
            WHEN coalesce(len(demands), 0) < 2 THEN 'too_few'
            WHEN round(641 / len(demands), 6) < 1.32 THEN if(is_even, 'smooth', 'erratic')
            ELSE if(is_even, 'intermittent', 'lumpy')
        END AS demand_class
    FROM (
        SELECT *, round(list_var_pop(demands) / list_avg(demands) ** 2, 6) < 0.49 AS is_even
        FROM series
    )
)
SELECT demand_class, model_name, horizon_days, count(*) AS n_rows,
    avg(forecast - actual) AS bias,
    avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse,
    if(sum(abs(actual)) >= 1e-9, sum(abs(forecast - actual)) / sum(abs(actual)), NULL) AS wape
FROM scored JOIN classes USING (part_id)
GROUP BY demand_class, model_name, horizon_days
