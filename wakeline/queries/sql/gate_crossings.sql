-- uses: passages, camera_frames
WITH gate AS (
    SELECT camera_id, inner_tick AS tick, 'enter' AS event, track_id, 'mouth' AS zone_from, 'inner' AS zone_to
    FROM passages WHERE first_zone = 'mouth'
    UNION ALL
    SELECT camera_id, closing_tick, 'exit', track_id, 'inner', 'mouth'
    FROM passages WHERE last_zone = 'mouth' AND inner_tick IS NOT NULL
)
SELECT camera_id, tick, ts, event, track_id, zone_from, zone_to,
       (count(*) FILTER (event = 'enter') OVER w)::INT AS enter_total,
       (count(*) FILTER (event = 'exit') OVER w)::INT AS exit_total
FROM gate JOIN camera_frames USING (camera_id, tick) WINDOW w AS (PARTITION BY camera_id ORDER BY tick)
