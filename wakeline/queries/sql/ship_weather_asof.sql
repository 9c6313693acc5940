-- uses: ships, readings
SELECT s.seq, s.ts, s.location, event, w.seq AS weather_seq, w.ts AS weather_ts, wave_height, temperature_2m,
       wind_speed_10m, wind_gusts_10m, visibility, weather_code, day_or_night, precipitation
FROM (SELECT *, unnest([hour, hour - INTERVAL 1 HOUR]) AS searched FROM ships) s
LEFT JOIN readings w
  ON w.location = s.location AND w.hour = s.searched AND w.ts BETWEEN s.ts - INTERVAL 60 MINUTE AND s.ts
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY w.ts DESC NULLS LAST, w.seq DESC) = 1
