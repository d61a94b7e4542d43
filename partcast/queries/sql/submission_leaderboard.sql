SELECT model_name, n_parts, avg(r2) AS score,
    (rank() OVER (ORDER BY round(avg(r2), 10) DESC NULLS LAST))::INT AS standing
FROM path_scores GROUP BY model_name, n_parts
