SELECT h.header, count(DISTINCT h.file_name) AS files, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines,
       list_sort(list_filter((SELECT list_distinct(flatten(list(string_split(header, ',')))) FROM weather_files),
                             lambda c: NOT list_contains(string_split(h.header, ','), c))) AS missing_columns
FROM weather_files h LEFT JOIN (SELECT file_name, count(*) AS n FROM weather_obs GROUP BY 1) l ON l.file_name = h.file_name
GROUP BY 1
