SELECT location, CASE WHEN temp2 > 0 THEN -temp / (2 * temp2) END AS balance_temp,
       CASE WHEN temp2 > 0 THEN const + temp * (-temp / (2 * temp2)) + temp2 * (-temp / (2 * temp2)) * (-temp / (2 * temp2)) END AS min_load_mwh
FROM quadratic_load_fit
