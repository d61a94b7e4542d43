SELECT process_date, part_id, consumption FROM grid LEFT JOIN history USING (part_id, process_date)
