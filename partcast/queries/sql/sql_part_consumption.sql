SELECT part_id, process_date, if(day <= 641, 'history', 'holdout') AS period_name, consumption
FROM all_days SEMI JOIN pin_list USING (part_id) WHERE day BETWEEN 1 AND 731
