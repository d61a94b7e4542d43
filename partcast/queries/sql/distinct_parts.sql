SELECT DISTINCT part_id FROM movements WHERE part_id IS NOT NULL
