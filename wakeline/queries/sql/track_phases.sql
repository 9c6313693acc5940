-- uses: known_points
SELECT camera_id, track_id, tick, first_tick, zone,
       CASE WHEN zone = 'inner' THEN 'inside' WHEN was_inside THEN 'leaving' ELSE 'approaching' END AS phase
FROM known_points
