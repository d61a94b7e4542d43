WITH lines AS (
    SELECT part_id, regr_intercept(consumption, day) AS intercept,
        regr_slope(consumption, day) AS slope
    FROM dense GROUP BY part_id
)
SELECT part_id,
    if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
    if(abs(slope) <= 1e-9, 0, slope) AS slope,
    round_even(round(list_sum(path[:30]), 6), 0) + 0 AS forecast_30d,
    round_even(round(list_sum(path[:60]), 6), 0) + 0 AS forecast_60d,
    round_even(round(list_sum(path[:90]), 6), 0) + 0 AS forecast_90d
FROM (SELECT *, [greatest(intercept + slope * d, 0) FOR d IN range(642, 732)] AS path FROM lines)
