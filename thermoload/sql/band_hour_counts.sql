SELECT location, temp_category, count(*) AS hours, count(*) FILTER (WHERE load_mwh IS NULL) AS null_load,
       count(*) FILTER (WHERE temp IS NULL) AS null_temp
FROM hw_banded GROUP BY 1, 2
