WITH RECURSIVE targets AS (
    SELECT model_name, part_id, [
        avg(forecast_30d), avg(forecast_60d) - avg(forecast_30d), avg(forecast_90d) - avg(forecast_60d)
    ] AS target
    FROM entry_rows SEMI JOIN eligible USING (part_id) GROUP BY model_name, part_id
),
steps AS MATERIALIZED (
    SELECT model_name, part_id, step, coalesce(consumption, 0) AS used,
        if(step % 30 = 1, target[step // 30 + 1], 0) AS target
    FROM (SELECT *, unnest(generate_series(1, 90)) AS step FROM targets)
    LEFT JOIN (SELECT part_id, day - 641 AS step, consumption FROM holdout) USING (part_id, step)
),
replay AS (
    SELECT model_name, part_id, 0::BIGINT AS step, 0::DOUBLE AS used, 0::DOUBLE AS added,
        0::DOUBLE AS balance
    FROM targets
    UNION ALL
    SELECT s.model_name, s.part_id, s.step, s.used, greatest(s.target - greatest(r.balance, 0), 0),
        greatest(s.target, r.balance, 0) - s.used
    FROM replay r JOIN steps s
        ON (s.model_name, s.part_id, s.step) = (r.model_name, r.part_id, r.step + 1)
)
SELECT model_name, part_id, sum(greatest(used, 0)) AS demand, sum(added) AS ordered,
    sum(greatest(-balance, 0)) AS unmet, (count(*) FILTER (balance < -1e-6))::INT AS n_short_days,
    avg(greatest(balance, 0)) AS mean_stock, greatest(arg_max(balance, step), 0) AS final_stock
FROM replay WHERE step > 0 GROUP BY model_name, part_id
