SELECT f.location, CAST(year(f.day_utc) AS INTEGER) AS year, count(*) AS days,
       CAST(sum(f.is_hot_day) AS BIGINT) AS hot_days, CAST(sum(f.is_heatwave_day) AS BIGINT) AS heatwave_days,
       CAST(coalesce(max(s.heatwaves), 0) AS BIGINT) AS heatwaves
FROM heatwave_flags f
LEFT JOIN (SELECT location, year(start_day) AS y, count(*) AS heatwaves FROM hw_runs WHERE days >= 3 GROUP BY 1, 2) s
  ON s.location = f.location AND s.y = year(f.day_utc)
GROUP BY 1, 2
