SELECT (row_number() OVER (ORDER BY md5('42:' || part_id)))::INT AS pick_order, * FROM eligible
