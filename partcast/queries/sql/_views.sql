-- Views that all statements in this folder can use. They state each rule the long way, on gap-free
-- series and row by row. Days are numbered from 2021-06-14: history is 1-641, holdout 642-731.
WITH
horizons AS (SELECT unnest([30, 60, 90]) AS horizon_days),
movement_rows AS (SELECT part_id, part_type, process_date, movement_id, usage_qty FROM movements),
qualifying AS (
    SELECT * FROM movements
    WHERE part_type = 10
        AND part_id IS NOT NULL AND movement_id IS NOT NULL AND usage_qty IS NOT NULL
),
counts AS (SELECT part_id, count(*) AS n_movements FROM qualifying GROUP BY part_id),
eligible AS (SELECT * FROM counts WHERE n_movements >= 50),
flagged AS (SELECT *, (part_id IN (SELECT part_id FROM pin_list)) IS TRUE AS pinned FROM eligible),
draw AS (
    SELECT (row_number() OVER (ORDER BY pinned DESC, md5('42:' || part_id)))::INT AS pick_order, *
    FROM flagged
),
usages AS (
    SELECT part_id, process_date, movement_id, count(*) AS n_rows, count(usage_qty) AS n_usages,
        avg(usage_qty) AS usage_qty, count(DISTINCT usage_qty) > 1 AS conflicting
    FROM movements WHERE part_id IS NOT NULL AND process_date IS NOT NULL
    GROUP BY part_id, process_date, movement_id
),
all_days AS (
    SELECT part_id, process_date, (process_date - DATE '2021-06-13')::INT AS day,
        sum(n_rows)::BIGINT AS n_rows, coalesce(sum(usage_qty), 0) AS consumption
    FROM usages GROUP BY part_id, process_date
),
days AS (SELECT * FROM all_days SEMI JOIN eligible USING (part_id)),
history AS (SELECT * FROM days WHERE day BETWEEN 1 AND 641),
holdout AS (SELECT * FROM days WHERE day BETWEEN 642 AND 731),
parts AS (SELECT DISTINCT part_id FROM history),
grid AS (
    SELECT part_id, day, DATE '2021-06-13' + day AS process_date
    FROM (SELECT part_id, unnest(generate_series(1, 641))::INT AS day FROM parts)
),
dense AS (
    SELECT grid.*, coalesce(consumption, 0) AS consumption
    FROM grid LEFT JOIN history USING (part_id, day)
),
series AS (
    SELECT part_id, list(consumption ORDER BY day) AS amounts,
        list(consumption ORDER BY day) FILTER (consumption > 1e-9) AS demands
    FROM dense GROUP BY part_id
),
random_paths AS (
    SELECT part_id, [
        (('0x' || md5('42:' || part_id || ':' || step)[:8])::BIGINT % 6)::INT
        FOR step IN generate_series(1, 90)
    ] AS daily_values
    FROM parts
),
all_actuals AS (
    SELECT part_id,
        coalesce(sum(consumption) FILTER (day <= 641 + 30), 0) AS actual_30d,
        coalesce(sum(consumption) FILTER (day <= 641 + 60), 0) AS actual_60d,
        sum(consumption) AS actual_90d
    FROM all_days WHERE day BETWEEN 642 AND 731 GROUP BY part_id
),
actuals AS (SELECT * FROM all_actuals SEMI JOIN eligible USING (part_id)),
all_outcomes AS (
    SELECT part_id, unnest([30, 60, 90]) AS horizon_days,
        unnest([actual_30d, actual_60d, actual_90d]) AS actual
    FROM all_actuals
),
outcomes AS (SELECT * FROM all_outcomes SEMI JOIN eligible USING (part_id)),
baseline AS (
    SELECT group_by_value AS part_id, prediction_1_value AS baseline_30d,
        prediction_2_value AS baseline_60d, prediction_3_value AS baseline_90d
    FROM stored_forecasts
),
entry_rows AS (
    SELECT 'challenger' AS model_name, * FROM challenger_forecasts
    UNION ALL
    SELECT 'baseline', * FROM baseline WHERE baseline_30d + baseline_60d + baseline_90d IS NOT NULL
),
entries AS (
    SELECT model_name, part_id, unnest([30, 60, 90]) AS horizon_days,
        unnest([forecast_30d, forecast_60d, forecast_90d]) AS forecast
    FROM entry_rows
),
scored AS (SELECT * FROM entries JOIN outcomes USING (part_id, horizon_days)),
report_lines AS (
    SELECT unnest(['baseline', 'challenger']) AS model_name, horizon_days FROM horizons
),
repeated AS (
    SELECT part_id,
        round_even(round(list_sum(amounts[552:581]), 6), 0) + 0 AS forecast_30d,
        round_even(round(list_sum(amounts[552:611]), 6), 0) + 0 AS forecast_60d,
        round_even(round(list_sum(amounts[552:641]), 6), 0) + 0 AS forecast_90d
    FROM series
),
checked_paths AS (
    SELECT *,
        daily_values IS NOT NULL
            AND len([x FOR x IN daily_values[:90] IF x IS NULL OR NOT isfinite(x)]) = 0 AS usable,
        if(usable, [coalesce(list_sum(daily_values[:h]), 0) FOR h IN [30, 60, 90]], NULL) AS sums,
        [round_even(round(x, 6), 0) + 0 FOR x IN sums] AS totals
    FROM forecast_paths
),
current_paths AS (
    SELECT * FROM checked_paths WHERE part_id IS NOT NULL
    QUALIFY usable AND 1 = row_number() OVER (
        PARTITION BY model_name, part_id ORDER BY submitted_at DESC, submission_id DESC
    )
),
path_scores AS (
    SELECT model_name, horizon_days, count(*) AS n_parts,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM (
        SELECT model_name, part_id, unnest([30, 60, 90]) AS horizon_days, unnest(totals) AS forecast
        FROM current_paths
    )
    JOIN outcomes USING (part_id, horizon_days)
    GROUP BY model_name, horizon_days
)
