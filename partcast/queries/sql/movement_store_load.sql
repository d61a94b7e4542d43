SELECT date_trunc('month', process_date)::DATE AS month_start,
    count(*) FILTER (loaded_at < DATE '2023-03-17') AS n_first_load,
    max(loaded_at) >= DATE '2023-03-17' AS reloaded,
    count(*) AS n_rows, sum(usage_qty) AS usage_sum
FROM movements GROUP BY month_start
