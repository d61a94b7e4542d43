SELECT * FROM draw
