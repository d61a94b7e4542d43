SELECT part_id, process_date,
    if(day >= 30, sum(consumption) OVER (own ROWS 29 PRECEDING), NULL) AS trailing_30d,
    if(day >= 60, sum(consumption) OVER (own ROWS 59 PRECEDING), NULL) AS trailing_60d,
    if(day >= 90, sum(consumption) OVER (own ROWS 89 PRECEDING), NULL) AS trailing_90d
FROM dense
WINDOW own AS (PARTITION BY part_id ORDER BY day)
