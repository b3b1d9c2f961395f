SELECT location, CAST(hour_utc AS DATE) AS day_utc, count(*) AS hours, count(temp_c) AS valid_hours
FROM station_hourly_temp GROUP BY 1, 2
