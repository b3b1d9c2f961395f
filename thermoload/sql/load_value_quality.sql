SELECT parent AS region, count(*) AS records, count(*) FILTER (WHERE value_mwh IS NULL) AS null_values,
       count(*) FILTER (WHERE value_mwh <= 0) AS non_positive, count(*) FILTER (WHERE value_mwh > 500000) AS too_high,
       count(*) FILTER (WHERE value_mwh > 0 AND value_mwh <= 500000) AS plausible
FROM raw_load GROUP BY 1
