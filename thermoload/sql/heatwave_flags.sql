SELECT d.location, d.day_utc, d.daily_max_temp_c, d.avg_temp_c,
       CASE WHEN d.daily_max_temp_c >= 32.22 THEN 1 ELSE 0 END AS is_hot_day,
       CASE WHEN r.days >= 3 THEN 1 ELSE 0 END AS is_heatwave_day
FROM daily_temp d
LEFT JOIN hw_hot_days h ON h.location = d.location AND h.day_utc = d.day_utc
LEFT JOIN hw_runs r ON r.location = h.location AND r.grp = h.grp
