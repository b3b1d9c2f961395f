SELECT t.region, t.hour_utc, t.temp_c, e.load_mwh
FROM region_hourly_temp t JOIN region_hourly_load e ON e.region = t.region AND e.hour_utc = t.hour_utc
WHERE e.load_mwh IS NULL OR (e.load_mwh > 0 AND e.load_mwh <= 500000)
