-- Readable lines with their location and whole-tenths temperature.
SELECT coalesce(l.label, o.STATION) AS location,
       CAST(o."DATE" AS TIMESTAMP) AS ts_utc,
       CASE WHEN trim(split_part(o.TMP, ',', 1)) = '+9999' THEN NULL
            WHEN regexp_matches(trim(split_part(o.TMP, ',', 1)), '^[+-]?[0-9]+$')
            THEN CAST(trim(split_part(o.TMP, ',', 1)) AS BIGINT) END AS tenths
FROM weather_obs o
LEFT JOIN (SELECT station, label FROM stations WHERE label IS NOT NULL) l ON o.STATION = l.station
WHERE regexp_matches(o."DATE", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_cast(o."DATE" AS TIMESTAMP) IS NOT NULL
