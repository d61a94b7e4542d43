SELECT part_id, if(pinned, 0, 1) AS priority FROM flagged
