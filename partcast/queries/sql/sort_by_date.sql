SELECT process_date, part_id, consumption FROM history ORDER BY process_date, part_id
