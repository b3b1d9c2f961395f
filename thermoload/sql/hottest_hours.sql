SELECT location, CAST(rank AS INTEGER) AS rank, hour_utc, temp, load_mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY temp DESC, hour_utc) AS rank
  FROM hourly_weather_load WHERE temp IS NOT NULL AND NOT isnan(temp)) WHERE rank <= 10
