SELECT location, is_hot_day, is_heatwave_day, count(*) AS days FROM heatwave_flags GROUP BY 1, 2, 3
