SELECT location, grp, min(day_utc) AS start_day, max(day_utc) AS end_day, count(*) AS days,
       max(daily_max_temp_c) AS peak_temp_c, avg(daily_max_temp_c) AS mean_max_temp_c
FROM hw_hot_days GROUP BY 1, 2
