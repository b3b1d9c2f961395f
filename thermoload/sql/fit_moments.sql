-- Centred moments of temperature and their co-moments with load.
SELECT r.location, m.n, m.mx, m.my,
       avg((r.x - m.mx) * (r.x - m.mx)) AS m2, avg((r.x - m.mx) * (r.x - m.mx) * (r.x - m.mx)) AS m3,
       avg((r.x - m.mx) * (r.x - m.mx) * (r.x - m.mx) * (r.x - m.mx)) AS m4,
       avg((r.x - m.mx) * (r.y - m.my)) AS c1, avg((r.x - m.mx) * (r.x - m.mx) * (r.y - m.my)) AS c2,
       count(*) FILTER (WHERE r.x > m.lo AND r.x < m.hi) AS mid
FROM fit_rows r JOIN fit_means m ON m.location = r.location
GROUP BY r.location, m.n, m.mx, m.my
