SELECT location FROM hourly_weather_load GROUP BY 1 ORDER BY count(*) DESC, location LIMIT 1
