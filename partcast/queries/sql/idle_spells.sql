SELECT part_id, min(process_date) AS first_date, max(process_date) AS last_date,
    count(*)::INT AS n_days,
    CASE
        WHEN count(*) = 641 THEN 'whole'
        WHEN min(day) = 1 THEN 'leading'
        WHEN max(day) = 641 THEN 'trailing'
        ELSE 'inner'
    END AS spell_kind
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY part_id ORDER BY day) AS spell
    FROM dense WHERE consumption <= 1e-9
)
GROUP BY part_id, spell HAVING count(*) >= 30
