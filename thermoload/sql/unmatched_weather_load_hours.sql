SELECT location, region, hour_utc, 'no_load' AS side FROM mapped_station_hours s
WHERE NOT EXISTS (SELECT 1 FROM region_hourly_load e WHERE e.region = s.region AND e.hour_utc = s.hour_utc)
UNION ALL
SELECT sp.location, sp.region, e.hour_utc, 'no_temp' AS side
FROM region_hourly_load e
JOIN (SELECT location, region, min(hour_utc) AS lo, max(hour_utc) AS hi FROM mapped_station_hours GROUP BY 1, 2) sp
  ON sp.region = e.region AND e.hour_utc BETWEEN sp.lo AND sp.hi
WHERE NOT EXISTS (SELECT 1 FROM mapped_station_hours s WHERE s.location = sp.location AND s.hour_utc = e.hour_utc)
