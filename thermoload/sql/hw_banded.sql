SELECT *, CASE WHEN temp < 0 THEN 'Cold (<0°C)' WHEN temp > 32 AND NOT isnan(temp) THEN 'Hot (>32°C)'
               ELSE 'Normal (0–32°C)' END AS temp_category
FROM hourly_weather_load
