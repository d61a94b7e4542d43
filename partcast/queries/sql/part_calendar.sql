SELECT process_date, part_id FROM grid
