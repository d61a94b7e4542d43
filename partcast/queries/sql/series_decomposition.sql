WITH trends AS (
    SELECT *, if(day BETWEEN 4 AND 638, avg(consumption) OVER week, NULL) AS trend
    FROM dense
    WINDOW week AS (PARTITION BY part_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
seasons AS (
    SELECT part_id, weekday(process_date) AS weekday, avg(consumption - trend) AS effect,
        effect - avg(effect) OVER (PARTITION BY part_id) AS seasonal
    FROM trends GROUP BY part_id, weekday
),
components AS (
    SELECT t.part_id, process_date, consumption, trend, seasonal,
        consumption - trend - seasonal AS remainder
    FROM trends t JOIN seasons s ON t.part_id = s.part_id AND weekday(process_date) = s.weekday
)
SELECT part_id, process_date,
    if(abs(consumption) <= 1e-9, 0, consumption) AS consumption,
    if(abs(trend) <= 1e-9, 0, trend) AS trend,
    if(abs(seasonal) <= 1e-9, 0, seasonal) AS seasonal,
    if(abs(remainder) <= 1e-9, 0, remainder) AS remainder
FROM components
