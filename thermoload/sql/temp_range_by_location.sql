SELECT location, min(CASE WHEN NOT isnan(temp) THEN temp END) AS min_temp, max(CASE WHEN NOT isnan(temp) THEN temp END) AS max_temp
FROM hourly_weather_load GROUP BY 1
