-- uses: labelled_readings
SELECT location, seq, ts, wave_height, temperature_2m, precipitation, weather_code, visibility, wind_speed_10m,
       day_or_night, wind_gusts_10m, rule_suitable
FROM labelled_readings WHERE ts IS NOT NULL AND location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY ts DESC, seq DESC) = 1
