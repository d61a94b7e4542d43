SELECT part_id,
    round_even(round(list_sum(path[:30]), 6), 0) + 0 AS forecast_30d,
    round_even(round(list_sum(path[:60]), 6), 0) + 0 AS forecast_60d,
    round_even(round(list_sum(path[:90]), 6), 0) + 0 AS forecast_90d
FROM (SELECT part_id, [amounts[614 + step % 28] FOR step IN range(90)] AS path FROM series)
