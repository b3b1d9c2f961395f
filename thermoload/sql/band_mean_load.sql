SELECT location, temp_category, avg(CASE WHEN NOT isnan(load_mwh) THEN load_mwh END) AS mean_load_mwh
FROM hw_banded GROUP BY 1, 2
