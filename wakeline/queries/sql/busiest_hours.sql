-- uses: hourly_departures, weather_by_hour
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY arrivals + departures DESC, hour))::INT AS place,
       hour, arrivals AS enters, departures AS exits, arrivals + departures AS crossings,
       wave_height, wind_speed_10m, weather_code
FROM hourly_departures LEFT JOIN weather_by_hour USING (hour, location)
QUALIFY place <= 5
