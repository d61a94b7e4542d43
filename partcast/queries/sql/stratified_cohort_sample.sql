SELECT *,
    row_number() OVER (own ORDER BY md5('42:' || part_id)) <= ceil(count(*) OVER own / 10)
        AS selected,
    count(*) OVER own / ceil(count(*) OVER own / 10) AS sample_weight
FROM (
    SELECT *, if(n_movements < 100, 'low', if(n_movements < 500, 'middle', 'high')) AS stratum
    FROM eligible
)
WINDOW own AS (PARTITION BY stratum)
