-- uses: readings
SELECT hour, location, seq, ts, wave_height, temperature_2m, precipitation, weather_code, visibility, wind_speed_10m,
       day_or_night, wind_gusts_10m
FROM readings QUALIFY row_number() OVER (PARTITION BY hour, location ORDER BY ts DESC, seq DESC) = 1
