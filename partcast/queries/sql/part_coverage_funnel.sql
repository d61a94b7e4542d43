WITH known AS (
    SELECT part_id FROM movements
    UNION SELECT part_id FROM challenger_forecasts
    UNION SELECT part_id FROM pin_list
    UNION SELECT part_id FROM baseline
)
SELECT part_id, coalesce(n_movements, 0) AS n_movements,
    (part_id IN (SELECT part_id FROM pin_list)) IS TRUE AS pinned,
    part_id IN (SELECT part_id FROM all_days WHERE day BETWEEN 1 AND 641) AS has_history,
    CASE
        WHEN (part_id IN (SELECT part_id FROM movements)) IS NOT TRUE THEN 'no_movements'
        WHEN part_id NOT IN (SELECT part_id FROM eligible) THEN 'not_eligible'
        WHEN part_id NOT IN (SELECT part_id FROM holdout) THEN 'no_holdout'
        WHEN (part_id IN (SELECT part_id FROM baseline)) IS NOT TRUE THEN 'no_baseline'
        WHEN part_id NOT IN (SELECT part_id FROM challenger_forecasts) THEN 'no_challenger'
        ELSE 'compared'
    END AS outcome
FROM known LEFT JOIN counts USING (part_id)
WHERE part_id IS NOT NULL
