-- Every reading with the conditions that it fails and its label.
-- uses: readings
SELECT *,
       list_filter([
           if(wave_height > 0.6 AND NOT isnan(wave_height), 'wave_height', NULL),
           if(wind_speed_10m > 10 AND NOT isnan(wind_speed_10m), 'wind_speed_10m', NULL),
           if(wind_gusts_10m > 15 AND NOT isnan(wind_gusts_10m), 'wind_gusts_10m', NULL),
           if(visibility < 5000, 'visibility', NULL),
           if(precipitation > 0.1 AND NOT isnan(precipitation), 'precipitation', NULL),
           if(weather_code IN (45, 48, 56, 57, 66, 67, 71, 73, 75, 77, 82, 85, 86, 95, 96, 99), 'weather_code', NULL)
       ], lambda cause: cause IS NOT NULL) AS causes,
       (CASE WHEN len(causes) > 0 THEN 0 WHEN weather_code IS NOT NULL THEN 1 END)::BIGINT AS rule_suitable,
       if(day_or_night = 'day', 1, 0)::BIGINT AS is_day,
       row_number() OVER (PARTITION BY hour, location ORDER BY ts DESC, seq DESC) = 1 AS ends_hour
FROM readings
