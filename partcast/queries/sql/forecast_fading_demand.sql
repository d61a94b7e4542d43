WITH fits AS (
    SELECT part_id,
        list_reduce(hits, lambda l, x: l + 0.02 * (x - l), list_avg(hits)) AS demand_chance,
        coalesce(list_reduce(demands, lambda l, x: l + 0.1 * (x - l), list_avg(demands)), 0)
            AS demand_size
    FROM (SELECT *, [(x > 1e-9)::DOUBLE FOR x IN amounts] AS hits FROM series)
)
SELECT *,
    round_even(round(30 * demand_chance * demand_size, 6), 0) + 0 AS forecast_30d,
    round_even(round(60 * demand_chance * demand_size, 6), 0) + 0 AS forecast_60d,
    round_even(round(90 * demand_chance * demand_size, 6), 0) + 0 AS forecast_90d
FROM fits
