SELECT * FROM movement_rows
