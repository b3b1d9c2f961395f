-- One row per element of response.data of the latest served pages.
SELECT json_extract_string(r, '$.period') AS period,
       json_extract_string(r, '$.parent') AS parent,
       json_extract_string(r, '$."parent-name"') AS parent_name,
       json_extract_string(r, '$.subba') AS subba,
       json_extract_string(r, '$."subba-name"') AS subba_name,
       CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value_mwh
FROM (SELECT unnest(json_extract(body, '$.response.data[*]')) AS r FROM latest_served_pages)
