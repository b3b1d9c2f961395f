SELECT coalesce(f.file_name, l.file_name) AS file_name, CASE WHEN f.file_name IS NULL THEN 'not_listed' ELSE 'no_lines' END AS issue,
       coalesce(l.n, 0) AS lines
FROM (SELECT DISTINCT file_name FROM weather_files) f
FULL OUTER JOIN (SELECT file_name, count(*) AS n FROM weather_obs GROUP BY 1) l ON l.file_name = f.file_name
WHERE f.file_name IS NULL OR l.file_name IS NULL
