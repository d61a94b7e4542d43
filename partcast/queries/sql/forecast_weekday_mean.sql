WITH weekdays AS (
    SELECT part_id, isodow(process_date) AS weekday, avg(consumption) AS mean
    FROM dense WHERE day > 641 - 26 * 7 GROUP BY ALL
),
rhythms AS (SELECT part_id, list(mean ORDER BY weekday) AS weekday_means FROM weekdays GROUP BY ALL)
SELECT part_id, weekday_means,
    round_even(round(list_sum(path[:30]), 6), 0) + 0 AS forecast_30d,
    round_even(round(list_sum(path[:60]), 6), 0) + 0 AS forecast_60d,
    round_even(round(list_sum(path[:90]), 6), 0) + 0 AS forecast_90d
FROM (
    SELECT *, [weekday_means[isodow(DATE '2023-03-17' + step::INT)] FOR step IN range(90)] AS path
    FROM rhythms
)
