WITH demands AS (
    SELECT *, (day - lag(day, 1, 0) OVER (PARTITION BY part_id ORDER BY day))::DOUBLE AS gap
    FROM history WHERE consumption > 1e-9
),
fits AS (
    SELECT part_id,
        list_reduce(list(consumption ORDER BY day), lambda l, x: l + 0.1 * (x - l)) AS demand_size,
        list_reduce(list(gap ORDER BY day), lambda l, x: l + 0.1 * (x - l)) AS demand_gap
    FROM demands GROUP BY part_id
)
SELECT *,
    round_even(round(30 * coalesce(0.95 * demand_size / demand_gap, 0), 6), 0) + 0 AS forecast_30d,
    round_even(round(60 * coalesce(0.95 * demand_size / demand_gap, 0), 6), 0) + 0 AS forecast_60d,
    round_even(round(90 * coalesce(0.95 * demand_size / demand_gap, 0), 6), 0) + 0 AS forecast_90d
FROM parts LEFT JOIN fits USING (part_id)
