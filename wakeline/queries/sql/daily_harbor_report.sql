-- uses: readings, crossings
WITH kept AS (
    SELECT *, ts::DATE AS day FROM readings WHERE ts IS NOT NULL AND location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY seq DESC) = 1
), conditions AS (
    SELECT location, day, count(*) AS readings,
           min(temperature_2m) FILTER (NOT isnan(temperature_2m)) AS min_temperature,
           max(temperature_2m) FILTER (NOT isnan(temperature_2m)) AS max_temperature,
           avg(wave_height) FILTER (NOT isnan(wave_height)) AS mean_wave,
           max(wave_height) FILTER (NOT isnan(wave_height)) AS max_wave,
           max(wind_gusts_10m) FILTER (NOT isnan(wind_gusts_10m)) AS max_gust
    FROM kept GROUP BY location, day
), codes AS (
    SELECT location, day, weather_code AS main_code FROM kept WHERE weather_code IS NOT NULL
    GROUP BY location, day, weather_code
    QUALIFY row_number() OVER (PARTITION BY location, day ORDER BY count(*) DESC, weather_code DESC) = 1
), traffic AS (
    SELECT location, ts::DATE AS day, count(*) FILTER (event = 'enter') AS enters,
           count(*) FILTER (event = 'exit') AS exits
    FROM crossings GROUP BY ALL
)
SELECT location, day, coalesce(enters, 0) AS enters, coalesce(exits, 0) AS exits, coalesce(readings, 0) AS readings,
       min_temperature, max_temperature, mean_wave, max_wave, max_gust, main_code
FROM conditions LEFT JOIN codes USING (location, day) FULL JOIN traffic USING (location, day)
