SELECT location, CAST(date_trunc('month', day_utc) AS DATE) AS month, count(avg_temp_c) AS days_with_temp,
       sum(greatest(18.0::DOUBLE - avg_temp_c, 0.0::DOUBLE)) AS heating_degree_days,
       sum(greatest(avg_temp_c - 18.0::DOUBLE, 0.0::DOUBLE)) AS cooling_degree_days,
       sum(daily_total_mwh) AS total_load_mwh
FROM daily_heat_load GROUP BY 1, 2
