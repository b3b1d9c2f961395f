SELECT location, count(*) AS n, avg(x) AS mx, avg(y) AS my, min(x) AS lo, max(x) AS hi FROM fit_rows GROUP BY 1
