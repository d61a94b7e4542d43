WITH limits AS (
    SELECT part_id, quantile_cont(consumption, 0.25) AS q1, quantile_cont(consumption, 0.75) AS q3
    FROM history WHERE consumption > 1e-9 GROUP BY part_id HAVING count(*) >= 8
)
SELECT part_id, process_date, consumption, q3 + 3 * (q3 - q1) AS upper_limit,
    least(consumption, upper_limit) AS capped
FROM history LEFT JOIN limits USING (part_id)
