SELECT f.location, m.region, f.day_utc, f.daily_max_temp_c, f.avg_temp_c, f.is_hot_day, f.is_heatwave_day,
       d.daily_total_mwh, d.daily_peak_mwh
FROM heatwave_flags f
LEFT JOIN station_region_map m ON m.location = f.location
LEFT JOIN daily_load d ON d.region = m.region AND d.day_utc = f.day_utc
