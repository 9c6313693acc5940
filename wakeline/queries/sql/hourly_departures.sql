-- uses: crossings
SELECT hour, location, count(*) FILTER (event = 'exit') AS departures, count(*) FILTER (event = 'enter') AS arrivals
FROM crossings GROUP BY hour, location
