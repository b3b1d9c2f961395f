SELECT location, count(*) AS "rows" FROM hourly_weather_load GROUP BY 1 ORDER BY 2 DESC, 1
