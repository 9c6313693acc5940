-- uses: weather_hourly_labeled, hourly_departures
SELECT w.* EXCLUDE (is_day), coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals
FROM weather_hourly_labeled w LEFT JOIN hourly_departures USING (hour, location)
