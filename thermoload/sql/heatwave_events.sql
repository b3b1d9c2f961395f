SELECT location, start_day, end_day, days, peak_temp_c, mean_max_temp_c FROM hw_runs WHERE days >= 3
