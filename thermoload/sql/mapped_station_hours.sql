SELECT t.location, m.region, t.hour_utc FROM station_hourly_temp t JOIN station_region_map m ON m.location = t.location
