-- uses: ships, weather_by_hour
SELECT s.ts, s.location, event, track_id, zone_from, zone_to, enter_total, exit_total, wave_height, temperature_2m,
       wind_speed_10m, wind_gusts_10m, visibility, weather_code, day_or_night, precipitation
FROM ships s LEFT JOIN weather_by_hour USING (hour, location)
