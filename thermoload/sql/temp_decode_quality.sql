SELECT STATION AS station, count(*) AS lines,
       count(*) FILTER (WHERE trim(split_part(TMP, ',', 1)) <> '+9999' AND regexp_matches(trim(split_part(TMP, ',', 1)), '^[+-]?[0-9]+$')) AS valid,
       count(*) FILTER (WHERE trim(split_part(TMP, ',', 1)) = '+9999') AS missing,
       count(*) FILTER (WHERE TMP IS NULL OR (trim(split_part(TMP, ',', 1)) <> '+9999' AND NOT regexp_matches(trim(split_part(TMP, ',', 1)), '^[+-]?[0-9]+$'))) AS unreadable,
       count(*) FILTER (WHERE "DATE" IS NULL OR NOT regexp_matches("DATE", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$') OR try_cast("DATE" AS TIMESTAMP) IS NULL) AS bad_dates
FROM weather_obs GROUP BY 1
