-- Every record of every full page, with its position in the listing.
SELECT parent, subba, requested_at, page_id, unnest(recs) AS rec, offset_rows + generate_subscripts(recs, 1) - 1 AS place
FROM (SELECT *, json_extract(body, '$.response.data[*]') AS recs FROM load_pages WHERE status = 200)
WHERE len(recs) >= page_length
