-- uses: seen_boxes
SELECT camera_id, track_id, first_tick, max(tick) AS last_tick, arg_min(ts, tick) AS first_ts,
       arg_max(ts, tick) AS last_ts, count(*) AS points, last(next_tick ORDER BY tick) AS closing_tick
FROM seen_boxes GROUP BY camera_id, track_id, first_tick
