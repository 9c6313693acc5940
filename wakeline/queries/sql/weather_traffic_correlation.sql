-- uses: observed_hours
WITH pairs AS (
    SELECT location, departures,
           unnest(['wave_height', 'wind_speed_10m', 'wind_gusts_10m', 'visibility', 'precipitation', 'temperature_2m'])
               AS measure,
           unnest([wave_height, wind_speed_10m, wind_gusts_10m, visibility, precipitation, temperature_2m]) AS x
    FROM observed_hours
), fitted AS (
    SELECT location, measure, count(*) AS hours, count(DISTINCT x) > 1 AND count(DISTINCT departures) > 1 AS both_vary,
           corr(departures, x) AS correlation, regr_slope(departures, x) AS slope
    FROM pairs WHERE NOT isnan(x) GROUP BY location, measure
)
SELECT location, measure, coalesce(hours, 0) AS hours, if(both_vary, correlation, NULL) AS correlation,
       if(both_vary, slope, NULL) AS slope
FROM (SELECT DISTINCT location, measure FROM pairs) LEFT JOIN fitted USING (location, measure)
