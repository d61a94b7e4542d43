SELECT * FROM movement_rows WHERE process_date BETWEEN DATE '2021-06-14' AND DATE '2023-03-16'
