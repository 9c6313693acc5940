-- uses: located_crossings, weather_hourly_labeled
SELECT camera_id, CASE rule_suitable WHEN 1 THEN 'suitable' WHEN 0 THEN 'unsuitable' ELSE 'unknown' END AS weather,
       location, count(*) FILTER (event = 'enter') AS arrivals, count(*) FILTER (event = 'exit') AS departures,
       count(DISTINCT hour) AS hours
FROM located_crossings LEFT JOIN weather_hourly_labeled USING (hour, location) GROUP BY ALL
