SELECT part_id, coalesce(len(demands), 0)::INT AS n_demand_days,
    if(n_demand_days >= 2, 641 / n_demand_days, NULL) AS mean_gap,
    if(n_demand_days >= 2, list_var_pop(demands) / list_avg(demands) ** 2, NULL) AS cv_squared,
    CASE
        WHEN n_demand_days < 2 THEN 'too_few'
        WHEN round(mean_gap, 6) < 1.32 THEN if(round(cv_squared, 6) < 0.49, 'smooth', 'erratic')
        ELSE if(round(cv_squared, 6) < 0.49, 'intermittent', 'lumpy')
    END AS demand_class
FROM series
