-- uses: located_crossings
WITH instants AS (
    SELECT location, ts, count(*) FILTER (event = 'enter') AS enters, count(*) FILTER (event = 'exit') AS exits
    FROM located_crossings GROUP BY location, ts
)
SELECT *, (sum(enters) OVER w)::BIGINT AS enter_total, (sum(exits) OVER w)::BIGINT AS exit_total,
       (sum(enters - exits) OVER w)::BIGINT AS occupancy
FROM instants WINDOW w AS (PARTITION BY location ORDER BY ts)
