-- Each episode with its first and last known zone and its first tick in the inner basin.
-- uses: track_episodes, known_points
SELECT * FROM track_episodes LEFT JOIN (
    SELECT camera_id, track_id, first_tick, arg_min(zone, tick) AS first_zone, arg_max(zone, tick) AS last_zone,
           min(tick) FILTER (zone = 'inner') AS inner_tick, count(*) FILTER (zone <> zone_from) AS changes
    FROM known_points GROUP BY ALL
) USING (camera_id, track_id, first_tick)
