SELECT part_id, process_date, movement_id, usage_qty FROM usages
