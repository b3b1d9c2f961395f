SELECT l.parent, l.subba, coalesce(n.next_offset, 0) AS next_offset, l.page_length FROM (
  SELECT parent, subba, arg_max(page_length, (requested_at, page_id)) AS page_length,
         max(CASE WHEN status = 200 AND coalesce(json_array_length(json_extract(body, '$.response.data')), 0) < page_length THEN 1 ELSE 0 END) AS ended
  FROM load_pages GROUP BY 1, 2) l
LEFT JOIN (SELECT parent, subba, arg_max(offset_rows + page_length, (offset_rows, requested_at, page_id)) AS next_offset
           FROM load_pages WHERE status = 200 GROUP BY 1, 2) n
  ON n.parent IS NOT DISTINCT FROM l.parent AND n.subba IS NOT DISTINCT FROM l.subba
WHERE l.ended = 0
