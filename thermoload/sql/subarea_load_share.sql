SELECT region, subba, records, total_mwh, total_mwh / nullif(sum(total_mwh) OVER (PARTITION BY region), 0) AS share
FROM (SELECT parent AS region, subba, count(*) AS records, sum(value_mwh) AS total_mwh FROM raw_load GROUP BY 1, 2)
