WITH leads AS (
    SELECT part_id, horizon_days,
        abs(avg(forecast - actual) FILTER (model_name = 'challenger'))
            - abs(avg(forecast - actual) FILTER (model_name = 'baseline')) AS baseline_lead
    FROM scored GROUP BY part_id, horizon_days
),
volumes AS (SELECT part_id, round(sum(consumption), 6) AS volume FROM history GROUP BY part_id)
SELECT len([x FOR x IN [100, 1000, 10000] IF volume >= x])::INT AS volume_band, horizon_days,
    count(*) FILTER (baseline_lead > 1e-6) AS baseline_wins,
    count(*) FILTER (baseline_lead < -1e-6) AS challenger_wins,
    count(*) FILTER (abs(baseline_lead) <= 1e-6) AS n_ties
FROM leads LEFT JOIN volumes USING (part_id)
WHERE baseline_lead IS NOT NULL
GROUP BY ALL
