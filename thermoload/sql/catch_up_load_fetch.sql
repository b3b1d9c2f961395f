SELECT region, strptime(period, '%Y-%m-%dT%H') AS hour_utc, sum(CAST(value AS DOUBLE)) AS load_mwh
FROM (
  SELECT rec->>'$.parent' AS region, rec->>'$.period' AS period, rec->>'$.value' AS value
  FROM (SELECT * FROM full_page_records
        QUALIFY row_number() OVER (PARTITION BY parent, subba, place ORDER BY requested_at DESC, page_id DESC) = 1) f
  JOIN load_resume_points p ON f.parent IS NOT DISTINCT FROM p.parent AND f.subba IS NOT DISTINCT FROM p.subba
  WHERE place < next_offset
  UNION ALL
  SELECT region, period, value
  FROM (SELECT s.parent AS region, s.period, s.value, p.next_offset,
               row_number() OVER (PARTITION BY p.parent, p.subba ORDER BY s.period, s.record_id) AS n
        FROM load_resume_points p JOIN load_service s ON s.parent = p.parent AND (p.subba IS NULL OR p.subba = s.subba))
  WHERE n > next_offset
)
GROUP BY ALL
