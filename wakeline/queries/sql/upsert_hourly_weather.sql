-- uses: readings, parse_weather_log
WITH offered AS (
    SELECT *, true AS stored FROM readings
    UNION ALL BY NAME
    SELECT *, date_trunc('hour', ts) AS hour, false AS stored FROM parse_weather_log
)
SELECT hour, location, seq, ts, wave_height, temperature_2m, precipitation, weather_code, visibility, wind_speed_10m,
       day_or_night, wind_gusts_10m,
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY hour, location) THEN 'replaced'
            ELSE 'added' END AS origin
FROM offered WHERE ts IS NOT NULL AND location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hour, location ORDER BY ts DESC, seq DESC, stored DESC) = 1
