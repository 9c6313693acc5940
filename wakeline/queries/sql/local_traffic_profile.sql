-- uses: crossings
WITH clocks AS (
    SELECT location, event, timezone(zone, timezone('UTC', ts)) AS clock
    FROM crossings
    JOIN (SELECT name, arg_min(timezone, harbor_id) AS zone FROM harbors GROUP BY name) ON name = location
)
SELECT location, isodow(clock)::INT AS weekday, hour(clock)::INT AS local_hour,
       count(*) FILTER (event = 'enter') AS enters, count(*) FILTER (event = 'exit') AS exits,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM clocks GROUP BY 1, 2, 3
