-- Hot days numbered by date; the difference to the day number is constant within a run.
SELECT location, day_utc, daily_max_temp_c,
       date_diff('day', DATE '1970-01-01', day_utc) - row_number() OVER (PARTITION BY location ORDER BY day_utc) AS grp
FROM daily_temp WHERE daily_max_temp_c >= 32.22
