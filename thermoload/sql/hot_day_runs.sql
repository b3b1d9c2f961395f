SELECT location, start_day, end_day, days, CASE WHEN days >= 3 THEN 1 ELSE 0 END AS is_heatwave FROM hw_runs
