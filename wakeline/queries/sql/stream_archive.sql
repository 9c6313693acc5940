-- uses: parse_ship_log, parse_weather_log
SELECT 'ships' AS feed, seq, stream, location, ts, event, track_id FROM parse_ship_log
UNION ALL BY NAME
SELECT 'weather' AS feed, seq, stream, location, ts, wave_height, weather_code FROM parse_weather_log
