-- Exact mean of the hour's readings: integer sum of tenths over ten times the count.
SELECT location, date_trunc('hour', ts_utc) AS hour_utc,
       CASE WHEN count(tenths) > 0 THEN CAST(sum(tenths) AS DOUBLE) / (count(tenths) * 10.0::DOUBLE) END AS temp_c
FROM decoded_readings GROUP BY 1, 2
