SELECT w.station, w.year, w.file_name, CASE WHEN f.file_name IS NULL THEN 'absent' ELSE 'incomplete' END AS reason
FROM (SELECT station, CAST(y AS INTEGER) AS year, coalesce(label, station) || '_' || CAST(y AS VARCHAR) || '.csv' AS file_name
      FROM stations, (VALUES (2023), (2024)) v(y)) w
LEFT JOIN (SELECT file_name, max(CAST(complete AS INTEGER)) AS complete FROM weather_files GROUP BY 1) f ON f.file_name = w.file_name
WHERE coalesce(f.complete, 0) = 0
