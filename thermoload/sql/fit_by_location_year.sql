SELECT location, CAST(year AS INTEGER) AS year, n,
       CASE WHEN ok THEN my - a2 * m2 - a1 * mx + a2 * mx * mx END AS const,
       CASE WHEN ok THEN a1 - 2 * a2 * mx END AS temp,
       CASE WHEN ok THEN a2 END AS temp2
FROM (SELECT *, (c1 * (m4 - m2 * m2) - c2 * m3) / nullif(m2 * (m4 - m2 * m2) - m3 * m3, 0) AS a1,
             (c2 * m2 - c1 * m3) / nullif(m2 * (m4 - m2 * m2) - m3 * m3, 0) AS a2,
             mid > 0 AND m2 * (m4 - m2 * m2) - m3 * m3 > 0 AS ok
      FROM fit_year_moments)
