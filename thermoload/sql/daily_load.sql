SELECT region, CAST(hour_utc AS DATE) AS day_utc, sum(load_mwh) AS daily_total_mwh, max(load_mwh) AS daily_peak_mwh
FROM (SELECT DISTINCT region, hour_utc, load_mwh FROM region_hourly_load) GROUP BY 1, 2
