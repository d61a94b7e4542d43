SELECT * FROM movement_rows SEMI JOIN pin_list USING (part_id)
