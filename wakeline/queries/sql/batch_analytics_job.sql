-- uses: parse_ship_log, parse_weather_log
WITH latest AS (
    SELECT * FROM parse_weather_log
    QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', ts), location ORDER BY ts DESC, seq DESC) = 1
)
SELECT s.ts, s.location, event, track_id, zone_from, zone_to, enter_total, exit_total, wave_height, temperature_2m,
       wind_speed_10m, wind_gusts_10m, visibility, weather_code, day_or_night, precipitation
FROM parse_ship_log s
LEFT JOIN latest w ON w.location = s.location AND date_trunc('hour', w.ts) = date_trunc('hour', s.ts)
