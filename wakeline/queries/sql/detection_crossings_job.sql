-- uses: link_tracks, camera_frames, zone_edges, resolve_camera_locations
WITH feet AS MATERIALIZED (
    SELECT *, (x1 + x2) / 2 * scale AS x, y2 * scale AS y FROM link_tracks JOIN camera_frames USING (camera_id, tick)
), sides AS (
    SELECT *, (xb - xa) * (y - ya) - (yb - ya) * (x - xa) AS side FROM feet JOIN zone_edges USING (camera_id)
), hits AS (
    SELECT det_id, zone FROM sides GROUP BY det_id, zone
    HAVING bool_or(side = 0 AND x BETWEEN least(xa, xb) AND greatest(xa, xb)
                            AND y BETWEEN least(ya, yb) AND greatest(ya, yb))
        OR count(*) FILTER ((ya > y) <> (yb > y) AND side * (yb - ya) > 0) % 2 = 1
), tracks AS (
    SELECT camera_id, (row_number() OVER (PARTITION BY camera_id ORDER BY min(tick), first_det_id))::INT AS track_id,
           arg_min(zone, tick) AS first_zone, arg_max(zone, tick) AS last_zone,
           min(tick) FILTER (zone = 'inner') AS inner_tick, last(next_tick ORDER BY tick) AS closing_tick
    FROM feet LEFT JOIN (SELECT det_id, max(zone) AS zone FROM hits GROUP BY det_id) USING (det_id)
    GROUP BY camera_id, first_det_id
), gate AS (
    SELECT camera_id, inner_tick AS tick, 'enter' AS event, track_id, 'mouth' AS zone_from, 'inner' AS zone_to
    FROM tracks WHERE first_zone = 'mouth'
    UNION ALL
    SELECT camera_id, closing_tick, 'exit', track_id, 'inner', 'mouth'
    FROM tracks WHERE last_zone = 'mouth' AND inner_tick IS NOT NULL
)
SELECT camera_id, tick, ts, location, event, track_id, zone_from, zone_to,
       (count(*) FILTER (event = 'enter') OVER w)::INT AS enter_total,
       (count(*) FILTER (event = 'exit') OVER w)::INT AS exit_total
FROM gate JOIN camera_frames USING (camera_id, tick) JOIN resolve_camera_locations USING (camera_id)
WHERE status = 'ok' WINDOW w AS (PARTITION BY camera_id ORDER BY tick)
