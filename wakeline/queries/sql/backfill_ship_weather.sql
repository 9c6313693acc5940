-- uses: merge_ship_log, readings, parse_weather_log
WITH offered AS (
    SELECT *, false AS late FROM readings
    UNION ALL BY NAME
    SELECT *, date_trunc('hour', ts) AS hour, true AS late FROM parse_weather_log
    WHERE seq NOT IN (SELECT seq FROM readings)
), latest AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY hour, location ORDER BY ts DESC, seq DESC) = 1
)
SELECT s.seq, s.ts, s.location, event, w.seq AS weather_seq, wave_height, temperature_2m, wind_speed_10m,
       wind_gusts_10m, visibility, weather_code, day_or_night, precipitation, coalesce(late, false) AS revised
FROM merge_ship_log s LEFT JOIN latest w ON w.location = s.location AND w.hour = date_trunc('hour', s.ts)
