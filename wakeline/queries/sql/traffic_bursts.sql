-- uses: running_occupancy
WITH flagged AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY location ORDER BY ts) + INTERVAL 10 MINUTE, true) AS starts
    FROM running_occupancy
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY location ORDER BY ts) AS burst FROM flagged
)
SELECT location, min(ts) AS first_ts, max(ts) AS last_ts, sum(enters)::BIGINT AS enters, sum(exits)::BIGINT AS exits
FROM numbered GROUP BY location, burst
