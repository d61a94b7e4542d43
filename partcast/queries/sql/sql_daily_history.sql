SELECT part_id, process_date, consumption
FROM all_days SEMI JOIN pin_list USING (part_id) WHERE day BETWEEN 1 AND 641
