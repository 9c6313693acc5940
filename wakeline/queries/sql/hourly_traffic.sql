-- uses: ships
SELECT hour, location, count(*) FILTER (event = 'enter') AS enters, count(*) FILTER (event = 'exit') AS exits,
       count(*) AS events
FROM ships GROUP BY hour, location
