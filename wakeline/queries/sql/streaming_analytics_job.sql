-- uses: parse_ship_log
SELECT date_trunc('hour', ts) AS hour, location, count(*) FILTER (event = 'enter') AS enters,
       count(*) FILTER (event = 'exit') AS exits, count(*) AS events, count(*) AS enriched_rows,
       max(max(enter_total)) OVER w - max(max(exit_total)) OVER w AS occupancy
FROM parse_ship_log GROUP BY 1, 2 WINDOW w AS (PARTITION BY location)
