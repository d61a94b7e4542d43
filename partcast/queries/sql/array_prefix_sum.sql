SELECT submission_id, sums[1] AS total_30d, sums[2] AS total_60d, sums[3] AS total_90d
FROM checked_paths WHERE usable
