SELECT location, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM fit_rows GROUP BY 1
