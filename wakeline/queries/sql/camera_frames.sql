-- Each camera's frames in order, with their place and their successor.
SELECT camera_id, tick, make_timestamp(epoch_us(ts)) AS ts, width, error, inference_ms, row_number() OVER w AS place,
       lead(tick) OVER w AS next_tick, make_timestamp(epoch_us(lead(ticks.ts) OVER w)) AS next_ts,
       if(width > 854, 854::DOUBLE / width, 1) AS scale
FROM ticks WINDOW w AS (PARTITION BY camera_id ORDER BY tick)
