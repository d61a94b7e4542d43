SELECT (row_number() OVER (ORDER BY draw.pick_order))::INT AS pick_order,
    part_id, n_movements, pinned
FROM draw WHERE n_movements > 50
ORDER BY 1 LIMIT 5
