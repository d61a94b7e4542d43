SELECT * FROM entry_rows
