SELECT process_date, count(loaded_at) AS n_rows
FROM (SELECT DATE '2021-06-14' + range::INT AS process_date FROM range(641))
LEFT JOIN movements USING (process_date)
GROUP BY process_date
