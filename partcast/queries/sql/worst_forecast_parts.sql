SELECT model_name,
    (row_number() OVER (own ORDER BY round(squared_error, 6) DESC, part_id))::INT AS standing,
    part_id, squared_error, squared_error / nullif(sum(squared_error) OVER own, 0) AS error_share
FROM (
    SELECT model_name, part_id, sum((forecast - actual) ** 2) AS squared_error
    FROM scored GROUP BY model_name, part_id
)
WINDOW own AS (PARTITION BY model_name)
QUALIFY standing <= 20
