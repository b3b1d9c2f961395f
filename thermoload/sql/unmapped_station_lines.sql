SELECT o.STATION AS station, s.station IS NOT NULL AS known, count(*) AS lines
FROM weather_obs o LEFT JOIN stations s ON s.station = o.STATION
WHERE s.region IS NULL GROUP BY 1, 2
