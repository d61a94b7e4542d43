-- The list of seasons turns by one each day, so that the coming day's season is always first.
WITH RECURSIVE states AS (
    SELECT part_id, 8 AS day, level, 0::DOUBLE AS trend, [x - level FOR x IN week] AS seasons
    FROM (SELECT part_id, amounts[:7] AS week, list_avg(week) AS level FROM series)
    UNION ALL
    SELECT part_id, day + 1, level + 0.9 * trend + 0.03 * e, 0.9 * trend + 0.001 * e,
        list_append(seasons[2:], seasons[1] + 0.05 * e)
    FROM (
        SELECT *, consumption - (level + 0.9 * trend + seasons[1]) AS e
        FROM states JOIN dense USING (part_id, day)
    )
)
SELECT part_id,
    round_even(round(list_sum(path[:30]), 6), 0) + 0 AS forecast_30d,
    round_even(round(list_sum(path[:60]), 6), 0) + 0 AS forecast_60d,
    round_even(round(list_sum(path[:90]), 6), 0) + 0 AS forecast_90d
FROM (
    SELECT part_id, [
        greatest(level + 9 * (1 - 0.9 ** h) * trend + seasons[(h - 1) % 7 + 1], 0)
        FOR h IN generate_series(1, 90)
    ] AS path
    FROM states WHERE day = 642
)
