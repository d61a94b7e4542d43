SELECT * FROM movement_rows SEMI JOIN eligible USING (part_id)
