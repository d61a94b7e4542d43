SELECT part_id AS group_by_value, count(*) AS n_rows,
    count(DISTINCT (baseline_30d, baseline_60d, baseline_90d)) AS n_versions,
    count(*) - count(baseline_30d + baseline_60d + baseline_90d) AS n_incomplete,
    count(*) FILTER (baseline_30d < 0 OR baseline_60d < 0 OR baseline_90d < 0) AS n_negative,
    count(*) FILTER (baseline_60d < baseline_30d OR baseline_90d < baseline_60d) AS n_falling,
    (part_id IN (SELECT part_id FROM movements)) IS TRUE AS known_part
FROM baseline GROUP BY part_id
