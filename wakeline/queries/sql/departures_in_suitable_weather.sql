-- uses: ships, weather_hourly_labeled
SELECT ts, location, track_id, zone_from, zone_to, wave_height, wind_speed_10m, wind_gusts_10m, visibility,
       precipitation, weather_code, day_or_night
FROM ships JOIN weather_hourly_labeled USING (hour, location) WHERE event = 'exit' AND rule_suitable = 1
