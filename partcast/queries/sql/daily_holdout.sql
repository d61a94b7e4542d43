SELECT process_date, part_id, consumption FROM holdout
