WITH attempts AS (
    SELECT part_id, known, h, unnest([1, 2, 3]) AS preference,
        unnest(['mean', 'recent', 'last_year']) AS model_name,
        unnest([
            h * list_avg(amounts[:known]),
            h * list_avg(amounts[known - 83:known]),
            list_sum(amounts[known - 363:known - 364 + h])
        ]) AS total,
        list_sum(amounts[known + 1:known + h]) AS followed
    FROM (
        SELECT *, unnest([30, 60, 90]) AS h
        FROM (SELECT *, unnest([551, 641]) AS known FROM series)
    )
),
candidates AS (
    SELECT part_id, preference, model_name,
        sum(abs(total - followed)) FILTER (known = 551) AS miss,
        list(total ORDER BY h) FILTER (known = 641) AS totals
    FROM attempts GROUP BY part_id, preference, model_name
    QUALIFY miss <= min(miss) OVER (PARTITION BY part_id) + 1e-6
)
SELECT part_id, model_name,
    round_even(round(totals[1], 6), 0) + 0 AS forecast_30d,
    round_even(round(totals[2], 6), 0) + 0 AS forecast_60d,
    round_even(round(totals[3], 6), 0) + 0 AS forecast_90d
FROM candidates QUALIFY preference = min(preference) OVER (PARTITION BY part_id)
