SELECT file_name, sum(c) AS lines, count(*) AS distinct_lines, sum(c) - count(*) AS repeated
FROM (SELECT *, count(*) AS c FROM weather_obs GROUP BY ALL) GROUP BY 1 HAVING sum(c) > count(*)
