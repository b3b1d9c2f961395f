SELECT d.region, CAST(d.rank AS INTEGER) AS rank, d.day_utc, d.daily_total_mwh, d.daily_peak_mwh,
       EXISTS (SELECT 1 FROM heatwave_flags f JOIN station_region_map m ON m.location = f.location
               WHERE m.region = d.region AND f.day_utc = d.day_utc AND f.is_heatwave_day = 1) AS any_heatwave
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY daily_total_mwh DESC, day_utc) AS rank
      FROM daily_load WHERE daily_total_mwh IS NOT NULL) d
WHERE d.rank <= 10
