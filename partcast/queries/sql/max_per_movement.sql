SELECT part_id, process_date, movement_id, max(usage_qty) AS max_usage_qty
FROM movements WHERE part_id IS NOT NULL AND process_date IS NOT NULL
GROUP BY part_id, process_date, movement_id
