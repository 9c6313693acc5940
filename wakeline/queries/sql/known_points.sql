-- Points in a known zone, with the previous such point of their episode.
-- uses: seen_boxes, classify_zones
SELECT camera_id, track_id, tick, ts, first_tick, zone, lag(tick) OVER w AS from_tick, lag(zone) OVER w AS zone_from,
       bool_or(zone = 'inner') OVER w AS was_inside
FROM seen_boxes JOIN classify_zones USING (camera_id, tick, track_id) WHERE zone <> 'unknown'
WINDOW w AS (PARTITION BY camera_id, track_id, first_tick ORDER BY tick)
