WITH months AS (
    SELECT part_id, sum(consumption) AS amount FROM dense
    WHERE process_date BETWEEN DATE '2021-07-01' AND DATE '2023-02-28'
    GROUP BY part_id, date_trunc('month', process_date)
),
steadiness AS (
    SELECT part_id,
        if(round(avg(amount), 6) > 0, stddev_pop(amount) / avg(amount), NULL) AS monthly_cv
    FROM months GROUP BY part_id
),
totals AS (
    SELECT part_id, sum(consumption) AS total_consumption,
        greatest(round(sum(consumption), 6), 0) AS weight
    FROM history GROUP BY part_id
),
shares AS (
    SELECT *, round(1 - sum(weight) OVER (ORDER BY weight) / sum(weight) OVER (), 6) AS above
    FROM totals
)
SELECT part_id, total_consumption,
    CASE WHEN weight = 0 THEN 'C' WHEN above < 0.8 THEN 'A' WHEN above < 0.95 THEN 'B' ELSE 'C' END
        AS abc_class,
    monthly_cv,
    if(round(monthly_cv, 6) < 0.5, 'X', if(round(monthly_cv, 6) < 1, 'Y', 'Z')) AS xyz_class
FROM shares JOIN steadiness USING (part_id)
