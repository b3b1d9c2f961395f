SELECT o.file_name, f.year, count(*) AS late_lines, min(o.ts) AS earliest, max(o.ts) AS latest
FROM (SELECT file_name, CAST("DATE" AS TIMESTAMP) AS ts FROM weather_obs
      WHERE regexp_matches("DATE", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$') AND try_cast("DATE" AS TIMESTAMP) IS NOT NULL) o
JOIN (SELECT file_name, any_value(year) AS year FROM weather_files GROUP BY 1) f ON f.file_name = o.file_name
WHERE year(o.ts) <> f.year GROUP BY 1, 2
