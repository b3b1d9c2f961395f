SELECT t.hour_utc, t.location, t.temp_c AS temp, e.load_mwh
FROM station_hourly_temp t
JOIN station_region_map m ON t.location = m.location
JOIN region_hourly_load e ON e.region = m.region AND e.hour_utc = t.hour_utc
WHERE e.load_mwh IS NULL OR (e.load_mwh > 0 AND e.load_mwh <= 500000)
