-- Draws a few parts to try a forecaster on: pinned parts first, each group in seeded random order.
--   :movements   name of the movement table
--   :part_type   kind of part to forecast
--   :more_than   a part needs strictly more valid rows than this
--   :pins        array of pinned part ids
--   :size        number of parts to draw
--   :seed        the same seed draws the same parts
WITH candidates AS (
    SELECT
        part_id,
        count(*) AS n_movements,
        array_contains(CAST(:pins AS ARRAY<STRING>), part_id) IS TRUE AS pinned,
        md5(concat_ws(':', CAST(:seed AS STRING), part_id)) AS ticket
    FROM IDENTIFIER(:movements)
    WHERE part_type = :part_type
        AND part_id IS NOT NULL AND movement_id IS NOT NULL AND usage_qty IS NOT NULL
    GROUP BY part_id
),
drawn AS (
    SELECT * FROM candidates
    WHERE n_movements > :more_than
    ORDER BY pinned DESC, ticket, part_id
    LIMIT :size
)
SELECT
    row_number() OVER (ORDER BY pinned DESC, ticket, part_id) AS pick_order,
    part_id,
    n_movements,
    pinned
FROM drawn
