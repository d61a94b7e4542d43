WITH records AS (
    SELECT part_id, (642 - min(day))::DOUBLE AS age,
        count(*) FILTER (consumption > 1e-9) / age AS x,
        coalesce(avg(consumption) FILTER (consumption > 1e-9), 0) AS size
    FROM all_days JOIN counts USING (part_id)
    WHERE n_movements < 50 AND day BETWEEN 1 AND 641
    GROUP BY part_id
),
pooled AS (SELECT *, sum(age * x) OVER () / sum(age) OVER () AS mu FROM records),
spread AS (
    SELECT *, count(*) OVER () AS n,
        (sum(age * (x - mu) ** 2) OVER () - (n - 1) * mu)
            / (sum(age) OVER () - sum(age * age) OVER () / sum(age) OVER ()) AS v
    FROM pooled
),
weighted AS (
    SELECT part_id, size, if(n > 1 AND v > 0, age * v / (age * v + mu), 0) AS credibility,
        credibility * x + (1 - credibility) * mu AS demand_rate
    FROM spread
)
SELECT part_id, credibility, demand_rate,
    round_even(round(30 * demand_rate * size, 6), 0) + 0 AS forecast_30d,
    round_even(round(60 * demand_rate * size, 6), 0) + 0 AS forecast_60d,
    round_even(round(90 * demand_rate * size, 6), 0) + 0 AS forecast_90d
FROM weighted
