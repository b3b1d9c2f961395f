SELECT location,
       max(CASE WHEN temp_category = 'Cold (<0°C)' THEN mean_load_mwh END) AS cold,
       max(CASE WHEN temp_category = 'Hot (>32°C)' THEN mean_load_mwh END) AS hot,
       max(CASE WHEN temp_category = 'Normal (0–32°C)' THEN mean_load_mwh END) AS normal
FROM band_mean_load GROUP BY 1
