SELECT * FROM movement_rows WHERE process_date BETWEEN DATE '2023-03-17' AND DATE '2023-06-14'
