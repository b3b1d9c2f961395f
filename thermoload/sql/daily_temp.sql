SELECT location, CAST(hour_utc AS DATE) AS day_utc, max(temp_c) AS daily_max_temp_c, avg(temp_c) AS avg_temp_c
FROM station_hourly_temp GROUP BY 1, 2
