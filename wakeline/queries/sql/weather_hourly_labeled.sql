-- uses: labelled_readings
SELECT hour, location, wave_height, wind_speed_10m, wind_gusts_10m, visibility, precipitation, temperature_2m,
       weather_code, day_or_night, is_day, rule_suitable
FROM labelled_readings WHERE ends_hour
