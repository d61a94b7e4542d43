SELECT part_id, process_date, movement_id, coalesce(usage_qty, 0) AS usage_qty FROM usages
