WITH runs AS (
    SELECT *, (
        date_min <= date_end AND date_end < date_pred
        AND min_num_movements > 0 AND coalesce(num_records, 0) >= 0
    ) IS TRUE AS valid
    FROM run_settings
),
candidates AS (
    SELECT *, list_contains(part_ids, part_id) IS TRUE AS pinned
    FROM runs JOIN counts ON n_movements >= min_num_movements
    WHERE valid
),
cohorts AS (
    SELECT * FROM candidates
    QUALIFY num_records IS NULL OR num_records >= row_number() OVER (
        PARTITION BY run_id ORDER BY pinned DESC, md5('42:' || part_id)
    )
),
members AS (
    SELECT *, unnest([30, 60, 90]) AS horizon_days, greatest(date_min, date_end - 89) AS repeat_from
    FROM cohorts
),
run_outcomes AS (
    SELECT run_id, part_id, horizon_days,
        coalesce(sum(consumption) FILTER (process_date <= date_end + horizon_days), 0) AS actual
    FROM members JOIN all_days USING (part_id)
    WHERE process_date > date_end AND process_date <= date_pred
    GROUP BY ALL
),
repeats AS (
    SELECT run_id, part_id, horizon_days, coalesce(sum(consumption) FILTER (
        process_date >= repeat_from AND process_date < repeat_from + horizon_days
    ), 0) AS total
    FROM members JOIN all_days USING (part_id)
    WHERE process_date BETWEEN date_min AND date_end
    GROUP BY ALL
),
contest AS (
    SELECT run_id, model_name, horizon_days, actual, forecast
    FROM run_outcomes JOIN entries USING (part_id, horizon_days) WHERE model_name = 'baseline'
    UNION ALL
    SELECT run_id, 'challenger', horizon_days, actual, round_even(round(total, 6), 0)
    FROM run_outcomes JOIN repeats USING (run_id, part_id, horizon_days)
),
scores AS (
    SELECT run_id, model_name,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM contest GROUP BY run_id, model_name, horizon_days
),
facts AS (
    SELECT run_id, true AS is_eligible FROM candidates
    UNION ALL BY NAME SELECT run_id, pinned FROM cohorts
    UNION ALL BY NAME SELECT * FROM scores
)
SELECT run_id, valid,
    if(valid, count(is_eligible), NULL) AS n_eligible,
    if(valid, count(pinned), NULL) AS n_cohort,
    if(valid, count(*) FILTER (pinned), NULL) AS n_pinned,
    avg(r2) FILTER (model_name = 'baseline') AS r2_baseline,
    avg(r2) FILTER (model_name = 'challenger') AS r2_challenger,
    if(valid, if(r2_baseline > r2_challenger, 'baseline', 'challenger'), NULL) AS winner
FROM runs LEFT JOIN facts USING (run_id)
GROUP BY run_id, valid
