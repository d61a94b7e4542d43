SELECT date_trunc('month', process_date)::DATE AS month_start, count(*) AS n_rows,
    count(*) - count(part_id) AS n_no_part,
    count(*) - count(part_type) AS n_no_type,
    count(*) - count(movement_id) AS n_no_movement_id,
    count(*) - count(usage_qty) AS n_no_usage,
    count(*) FILTER (usage_qty < 0) AS n_negative,
    count(*) - count(DISTINCT (part_id, part_type, process_date, movement_id, usage_qty))
        AS n_repeats,
    count(part_id || movement_id || usage_qty) FILTER (part_type = 10) AS n_qualifying
FROM movements GROUP BY month_start
