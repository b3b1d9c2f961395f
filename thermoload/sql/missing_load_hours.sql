SELECT e.region, e.subba, e.hour_utc FROM (
  SELECT region, subba, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_utc
  FROM (SELECT parent AS region, subba, min(strptime(period, '%Y-%m-%dT%H')) AS lo, max(strptime(period, '%Y-%m-%dT%H')) AS hi
        FROM raw_load WHERE period IS NOT NULL GROUP BY 1, 2)) e
WHERE NOT EXISTS (SELECT 1 FROM raw_load r WHERE r.parent IS NOT DISTINCT FROM e.region AND r.subba IS NOT DISTINCT FROM e.subba
                  AND strptime(r.period, '%Y-%m-%dT%H') = e.hour_utc)
