-- The daily consumption of named parts, with each movement counted once, as history and holdout.
--   :movements   name of the movement table
--   :part_ids    array of part ids
--   :first_day, :last_day   the days to list, both included
--   :cutoff      the last day that counts as history
SELECT
    part_id,
    process_date,
    if(process_date <= :cutoff, 'history', 'holdout') AS period_name,
    coalesce(sum(usage_qty), 0D) AS consumption
FROM (
    SELECT part_id, process_date, avg(usage_qty) AS usage_qty
    FROM IDENTIFIER(:movements)
    WHERE process_date BETWEEN :first_day AND :last_day
        AND part_id BETWEEN array_min(:part_ids) AND array_max(:part_ids)
        AND array_contains(CAST(:part_ids AS ARRAY<STRING>), part_id)
    GROUP BY part_id, process_date, movement_id
)
GROUP BY part_id, process_date
