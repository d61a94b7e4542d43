WITH ranges AS (
    SELECT part_id, horizon_days, list_aggregate(
        [list_sum(amounts[d:d + horizon_days - 1]) FOR d IN generate_series(1, 642 - horizon_days)],
        'quantile_cont', [0.1, 0.5, 0.9]
    ) AS q
    FROM (SELECT *, unnest([30, 60, 90]) AS horizon_days FROM series)
)
SELECT part_id, horizon_days, q[1] AS q10, q[2] AS q50, q[3] AS q90, coalesce(actual, 0) AS actual,
    coalesce(actual, 0) BETWEEN q10 - 1e-6 AND q90 + 1e-6 AS covered
FROM ranges LEFT JOIN outcomes USING (part_id, horizon_days)
