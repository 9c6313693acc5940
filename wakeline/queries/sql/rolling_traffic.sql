-- uses: hourly_departures
WITH calendar AS (
    SELECT location, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM hourly_departures GROUP BY location
), series AS (
    SELECT location, hour, coalesce(arrivals, 0) AS enters, coalesce(departures, 0) AS exits
    FROM calendar LEFT JOIN hourly_departures USING (location, hour)
)
SELECT *, (sum(enters) OVER w)::BIGINT AS enters_24h, (sum(exits) OVER w)::BIGINT AS exits_24h,
       (sum(enters - exits) OVER w)::BIGINT AS net_24h
FROM series WINDOW w AS (PARTITION BY location ORDER BY hour RANGE INTERVAL 23 HOUR PRECEDING)
