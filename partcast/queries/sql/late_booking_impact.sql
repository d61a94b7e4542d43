WITH early AS (
    SELECT part_id, process_date, sum(usage_qty) AS known, sum(n_late) AS n_late
    FROM (
        SELECT part_id, process_date,
            avg(usage_qty) FILTER (loaded_at < DATE '2023-03-17') AS usage_qty,
            count(*) FILTER (loaded_at >= DATE '2023-03-17') AS n_late
        FROM movements GROUP BY part_id, process_date, movement_id
    )
    GROUP BY part_id, process_date
)
SELECT part_id, sum(n_late)::BIGINT AS n_late_rows,
    coalesce(sum(known), 0) AS total_known, sum(consumption) AS total_now,
    (count(*) FILTER (abs(consumption - coalesce(known, 0)) > 1e-9))::INT AS n_changed_days
FROM history JOIN early USING (part_id, process_date)
GROUP BY part_id
