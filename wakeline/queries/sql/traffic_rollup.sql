-- uses: hourly_departures
SELECT ['location_day', 'location', 'day', 'all'][grouping(location, day) + 1] AS level, location, day,
       sum(arrivals)::BIGINT AS enters, sum(departures)::BIGINT AS exits, sum(arrivals - departures)::BIGINT AS net,
       count(*) AS active_hours, max(arrivals + departures) AS peak_crossings
FROM (SELECT *, hour::DATE AS day FROM hourly_departures)
GROUP BY CUBE (location, day) HAVING count(*) > 0
