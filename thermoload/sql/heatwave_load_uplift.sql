SELECT location, count(*) FILTER (WHERE is_heatwave_day = 1) AS heatwave_days, count(*) FILTER (WHERE is_heatwave_day = 0) AS other_days,
       avg(daily_total_mwh) FILTER (WHERE is_heatwave_day = 1) AS heatwave_mean_mwh,
       avg(daily_total_mwh) FILTER (WHERE is_heatwave_day = 0) AS other_mean_mwh,
       (avg(daily_total_mwh) FILTER (WHERE is_heatwave_day = 1)) / nullif(avg(daily_total_mwh) FILTER (WHERE is_heatwave_day = 0), 0) AS uplift
FROM daily_heat_load WHERE daily_total_mwh IS NOT NULL GROUP BY 1
