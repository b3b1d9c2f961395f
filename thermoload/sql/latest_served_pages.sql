SELECT page_id, parent, subba, offset_rows, page_length, requested_at, status, body FROM (
  SELECT *, row_number() OVER (PARTITION BY parent, subba, offset_rows ORDER BY requested_at DESC, page_id DESC) AS rn
  FROM load_pages WHERE status = 200) WHERE rn = 1
