WITH attempts AS (
    SELECT part_id, known, h, unnest([1, 2, 3]) AS preference,
        unnest(['mean', 'recent', 'last_year']) AS model_name,
        unnest([
            h * list_avg(amounts[:known]),
            h * list_avg(amounts[known - 83:known]),
            list_sum(amounts[known - 363:known - 364 + h])
        ]) AS total
    FROM (
        SELECT *, unnest([30, 60, 90]) AS h
        FROM (SELECT *, unnest(range(641, 370, -30)) AS known FROM series)
    )
),
followed AS (
    SELECT part_id, known, h,
        coalesce(sum(consumption) FILTER (day BETWEEN known + 1 AND known + h), 0) AS actual
    FROM (SELECT DISTINCT part_id, known, h FROM attempts) JOIN days USING (part_id)
    GROUP BY part_id, known, h
    HAVING bool_or(day BETWEEN 1 AND known) AND bool_or(day BETWEEN known + 1 AND known + 90)
),
scores AS (
    SELECT known, model_name, count(*) AS n_parts,
        CASE
            WHEN count(actual) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(forecast = actual)::INT
            ELSE 1 - avg((forecast - actual) ** 2) / var_pop(actual)
        END AS r2
    FROM (SELECT *, round_even(round(total, 6), 0) AS forecast FROM attempts)
    JOIN followed USING (part_id, known, h)
    GROUP BY known, model_name, h
),
lines AS (
    SELECT range AS known, unnest(['mean', 'recent', 'last_year']) AS model_name
    FROM range(641, 370, -30)
)
SELECT DATE '2021-06-13' + known::INT AS cutoff_date, model_name,
    coalesce(max(n_parts), 0) AS n_parts, avg(r2) AS score
FROM lines LEFT JOIN scores USING (known, model_name)
GROUP BY known, model_name
