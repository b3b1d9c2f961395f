SELECT h.location, h.hour_utc, h.temp, h.load_mwh,
       CASE WHEN NOT isnan(h.temp) THEN f.const + f.temp * h.temp + f.temp2 * h.temp * h.temp END AS predicted_mwh,
       h.load_mwh - CASE WHEN NOT isnan(h.temp) THEN f.const + f.temp * h.temp + f.temp2 * h.temp * h.temp END AS residual_mwh
FROM hourly_weather_load h JOIN quadratic_load_fit f ON f.location = h.location WHERE f.const IS NOT NULL
