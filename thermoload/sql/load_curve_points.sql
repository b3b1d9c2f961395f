SELECT f.location, CAST(g.i AS INTEGER) AS i, g.t AS temp, f.const + f.temp * g.t + f.temp2 * g.t * g.t AS predicted_load_mwh
FROM quadratic_load_fit f
JOIN (SELECT r.location, s.i, CASE WHEN s.i = 199 THEN r.max_temp ELSE s.i * ((r.max_temp - r.min_temp) / 199) + r.min_temp END AS t
      FROM temp_range_by_location r, range(200) s(i) WHERE r.min_temp IS NOT NULL) g ON g.location = f.location
WHERE f.const IS NOT NULL
