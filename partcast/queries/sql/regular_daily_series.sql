SELECT part_id, amounts AS daily_values FROM series
