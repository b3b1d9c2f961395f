SELECT p.location, p.hour_utc, p.temp, p.load_mwh, p.residual_mwh, p.residual_mwh / s.s AS z
FROM predict_load_from_fit p
JOIN (SELECT location, stddev_pop(residual_mwh) AS s FROM predict_load_from_fit WHERE residual_mwh IS NOT NULL GROUP BY 1) s
  ON s.location = p.location
WHERE p.residual_mwh IS NOT NULL AND s.s > 0 AND abs(p.residual_mwh) > 3 * s.s
