-- uses: log_fields
SELECT seq, texts['stream'] AS stream, texts['location'] AS location, texts['timestamp'] AS timestamp,
       numbers['wave_height'] AS wave_height, numbers['temperature_2m'] AS temperature_2m,
       numbers['precipitation'] AS precipitation, wholes['weather_code'] AS weather_code,
       numbers['visibility'] AS visibility, numbers['wind_speed_10m'] AS wind_speed_10m,
       texts['day_or_night'] AS day_or_night, numbers['wind_gusts_10m'] AS wind_gusts_10m, ts
FROM log_fields WHERE feed = 'weather'
