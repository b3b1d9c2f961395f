SELECT DISTINCT location FROM hourly_weather_load
