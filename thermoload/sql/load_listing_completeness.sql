SELECT a.parent, a.subba, s.announced, coalesce(s.received, 0) AS received, coalesce(s.pages, 0) AS pages,
       a.throttled, coalesce(s.received = s.announced, false) AS complete
FROM (SELECT parent, subba, count(*) FILTER (WHERE status = 429) AS throttled FROM load_pages GROUP BY 1, 2) a
LEFT JOIN (SELECT parent, subba, max(CAST(CAST(json_extract_string(body, '$.response.total') AS DOUBLE) AS BIGINT)) AS announced,
                  CAST(sum(coalesce(json_array_length(json_extract(body, '$.response.data')), 0)) AS BIGINT) AS received,
                  count(*) AS pages
           FROM latest_served_pages GROUP BY 1, 2) s
  ON s.parent IS NOT DISTINCT FROM a.parent AND s.subba IS NOT DISTINCT FROM a.subba
