SELECT region, CAST(hour_utc AS DATE) AS day_utc, arg_min(hour_utc, (-load_mwh, hour_utc)) AS peak_hour, max(load_mwh) AS peak_mwh
FROM region_hourly_load WHERE load_mwh IS NOT NULL GROUP BY 1, 2
