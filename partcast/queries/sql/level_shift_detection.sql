WITH splits AS (
    SELECT part_id, process_date + 1 AS shift_date,
        avg(consumption) OVER own AS mean_before,
        avg(consumption) OVER (own ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS mean_after,
        day * (641 - day) * (mean_before - mean_after) ** 2 / 641 AS gain
    FROM dense
    WINDOW own AS (PARTITION BY part_id ORDER BY day)
    QUALIFY day BETWEEN 28 AND 641 - 28
),
best AS (
    SELECT DISTINCT ON (part_id) *, max(gain) OVER (PARTITION BY part_id) AS greatest_gain
    FROM splits
    QUALIFY greatest_gain > 1e-12 AND gain >= greatest_gain * (1 - 1e-9)
    ORDER BY part_id, shift_date
)
SELECT part_id, shift_date, mean_before, mean_after FROM parts LEFT JOIN best USING (part_id)
