-- uses: known_points
SELECT camera_id, track_id, tick, ts, first_tick, from_tick, zone_from, zone AS zone_to
FROM known_points WHERE zone <> zone_from
