SELECT m.region, t.hour_utc, count(t.temp_c) AS stations, avg(t.temp_c) AS temp_c
FROM station_hourly_temp t JOIN station_region_map m ON m.location = t.location GROUP BY 1, 2
