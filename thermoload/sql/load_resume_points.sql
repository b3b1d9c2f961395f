-- The first position that follows a stored one, or starts the listing, and is not stored itself.
SELECT parent, subba, min(place) AS next_offset
FROM ((SELECT parent, subba, place + 1 AS place FROM full_page_records UNION SELECT parent, subba, 0 FROM load_pages)
      EXCEPT SELECT parent, subba, place FROM full_page_records)
GROUP BY ALL
