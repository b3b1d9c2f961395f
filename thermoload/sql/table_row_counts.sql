SELECT 'decoded_readings' AS table_name, count(*) AS row_count FROM decoded_readings
UNION ALL SELECT 'station_hourly_temp', count(*) FROM station_hourly_temp
UNION ALL SELECT 'raw_load', count(*) FROM raw_load
UNION ALL SELECT 'region_hourly_load', count(*) FROM region_hourly_load
UNION ALL SELECT 'hourly_weather_load', count(*) FROM hourly_weather_load
UNION ALL SELECT 'daily_temp', count(*) FROM daily_temp
UNION ALL SELECT 'heatwave_flags', count(*) FROM heatwave_flags
UNION ALL SELECT 'daily_load', count(*) FROM daily_load
UNION ALL SELECT 'daily_heat_load', count(*) FROM daily_heat_load
