SELECT day_utc, mean_load_mwh FROM daily_mean_load WHERE location = (SELECT location FROM busiest_location)
ORDER BY day_utc
