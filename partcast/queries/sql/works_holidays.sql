SELECT process_date, count(*) FILTER (consumption > 1e-9) AS n_parts,
    median(n_parts) OVER (PARTITION BY isodow(process_date)) AS usual_parts
FROM (SELECT DATE '2021-06-14' + range::INT AS process_date FROM range(641))
LEFT JOIN all_days USING (process_date)
GROUP BY process_date
QUALIFY n_parts < 0.6 * usual_parts
