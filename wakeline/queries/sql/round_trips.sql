-- uses: crossings
SELECT location, track_id, ts AS entered_at, lead(ts) OVER w AS exited_at,
       (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6 AS stay_seconds
FROM (SELECT DISTINCT location, track_id, ts, event FROM crossings WHERE track_id IS NOT NULL)
WINDOW w AS (PARTITION BY location, track_id ORDER BY ts, event)
QUALIFY event = 'enter' AND lead(event) OVER w = 'exit' AND stay_seconds <= 3600
