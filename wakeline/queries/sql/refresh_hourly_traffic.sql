-- uses: ships, parse_ship_log
WITH counted AS (
    SELECT hour, location, event, false AS is_new FROM ships
    UNION ALL
    SELECT date_trunc('hour', ts), location, event, true FROM parse_ship_log
    WHERE coalesce(seq > (SELECT max(seq) FROM ships), true)
)
SELECT hour, location, count(*) FILTER (event = 'enter') AS enters, count(*) FILTER (event = 'exit') AS exits,
       count(*) AS events, count(*) FILTER (is_new) AS added_events
FROM counted GROUP BY hour, location
