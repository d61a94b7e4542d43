SELECT * FROM baseline SEMI JOIN eligible USING (part_id)
