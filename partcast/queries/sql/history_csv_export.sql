SELECT part_id, count(*) AS n_days, min(process_date) AS first_date, max(process_date) AS last_date,
    sum(consumption) AS total_consumption, max(consumption) AS max_consumption
FROM dense GROUP BY part_id
