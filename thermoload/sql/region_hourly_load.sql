SELECT parent AS region, strptime(period, '%Y-%m-%dT%H') AS hour_utc, sum(value_mwh) AS load_mwh
FROM raw_load GROUP BY 1, 2
