SELECT * FROM movement_rows WHERE part_type = 10
