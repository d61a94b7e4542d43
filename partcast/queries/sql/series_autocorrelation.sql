WITH centred AS (
    SELECT part_id, [x - mean FOR x IN amounts] AS d, unnest(range(1, 29))::INT AS lag_days
    FROM (SELECT *, list_avg(amounts) AS mean FROM series)
)
SELECT part_id, lag_days,
    CASE WHEN list_dot_product(d, d) >= 1e-12
        THEN list_dot_product(d[:641 - lag_days], d[1 + lag_days:]) / list_dot_product(d, d)
    END AS autocorrelation
FROM centred
