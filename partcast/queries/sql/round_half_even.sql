SELECT part_id,
    round_even(round(baseline_30d, 6), 0) + 0 AS baseline_30d,
    round_even(round(baseline_60d, 6), 0) + 0 AS baseline_60d,
    round_even(round(baseline_90d, 6), 0) + 0 AS baseline_90d
FROM baseline
