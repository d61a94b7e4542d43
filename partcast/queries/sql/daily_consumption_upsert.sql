SELECT part_id, process_date, consumption,
    CASE
        WHEN max(loaded_at) < DATE '2023-03-17' THEN 'kept'
        WHEN min(loaded_at) < DATE '2023-03-17' THEN 'updated'
        ELSE 'inserted'
    END AS row_state
FROM all_days JOIN movements USING (part_id, process_date)
GROUP BY part_id, process_date, consumption
