SELECT * FROM baseline
