WITH steps AS (
    SELECT model_name, part_id, unnest(daily_values[:90]) AS forecast,
        641 + generate_subscripts(daily_values[:90], 1) AS day
    FROM current_paths SEMI JOIN eligible USING (part_id)
)
SELECT model_name, (day - 641)::INT AS lead_day, count(*) AS n_parts,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM (
    SELECT *, forecast - coalesce(consumption, 0) AS miss
    FROM steps LEFT JOIN holdout USING (part_id, day)
)
GROUP BY model_name, day
