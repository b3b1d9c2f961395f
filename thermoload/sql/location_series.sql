SELECT hour_utc, temp, load_mwh FROM hourly_weather_load WHERE location = (SELECT location FROM busiest_location)
ORDER BY hour_utc
