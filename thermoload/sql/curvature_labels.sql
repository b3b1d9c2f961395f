SELECT c.location, f.temp2 AS sensitivity, c.temp AS label_temp, c.predicted_load_mwh AS label_load,
       printf('%s: %.1f', c.location, f.temp2) AS label
FROM load_curve_points c JOIN quadratic_load_fit f ON f.location = c.location WHERE c.i = 170
