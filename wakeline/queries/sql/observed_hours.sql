-- Labelled hours with a known time and place, and their departures.
-- uses: labelled_readings, hourly_departures
SELECT w.*, coalesce(departures, 0) AS departures
FROM labelled_readings w LEFT JOIN hourly_departures USING (hour, location)
WHERE ends_hour AND w.hour IS NOT NULL AND w.location IS NOT NULL
