SELECT location, CAST(hour(hour_utc) AS INTEGER) AS hour_of_day, count(*) AS hours,
       avg(CASE WHEN NOT isnan(temp) THEN temp END) AS mean_temp,
       avg(CASE WHEN NOT isnan(load_mwh) THEN load_mwh END) AS mean_load_mwh
FROM hourly_weather_load GROUP BY 1, 2
