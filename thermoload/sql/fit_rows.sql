SELECT location, year(hour_utc) AS year, temp AS x, load_mwh AS y FROM hourly_weather_load
WHERE temp IS NOT NULL AND load_mwh IS NOT NULL AND isfinite(temp) AND isfinite(load_mwh)
