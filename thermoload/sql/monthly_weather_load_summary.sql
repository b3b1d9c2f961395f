SELECT location, CAST(date_trunc('month', hour_utc) AS DATE) AS month, count(*) AS hours,
       avg(CASE WHEN NOT isnan(temp) THEN temp END) AS mean_temp, max(CASE WHEN NOT isnan(temp) THEN temp END) AS max_temp,
       avg(CASE WHEN NOT isnan(load_mwh) THEN load_mwh END) AS mean_load_mwh,
       max(CASE WHEN NOT isnan(load_mwh) THEN load_mwh END) AS peak_load_mwh
FROM hourly_weather_load GROUP BY 1, 2
