SELECT part_id, n_movements, pinned, if(pick_order <= 11, pick_order, NULL) AS pick_order
FROM draw
