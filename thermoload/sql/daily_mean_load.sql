SELECT location, CAST(hour_utc AS DATE) AS day_utc, avg(CASE WHEN NOT isnan(load_mwh) THEN load_mwh END) AS mean_load_mwh
FROM hourly_weather_load GROUP BY 1, 2
