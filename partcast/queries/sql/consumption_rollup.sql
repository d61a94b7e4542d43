SELECT part_id, grain, date_trunc(grain, process_date)::DATE AS period_start,
    sum(consumption) AS consumption, count(*)::INT AS n_days
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM all_days)
GROUP BY part_id, grain, period_start
