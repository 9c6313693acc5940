-- uses: observed_hours, hourly_departures
SELECT hour, location, seq AS weather_seq, rule_suitable, coalesce(t.departures, 0) AS departures,
       coalesce(arrivals, 0) AS arrivals
FROM observed_hours FULL JOIN hourly_departures t USING (hour, location)
