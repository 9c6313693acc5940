-- uses: seen_boxes, classify_zones
SELECT camera_id, floor(foot_x / 32)::INT AS cell_x, floor(foot_y / 32)::INT AS cell_y, count(*) AS points,
       count(*) FILTER (zone = 'unknown') AS unzoned_points, count(DISTINCT (track_id, first_tick)) AS episodes
FROM classify_zones JOIN seen_boxes USING (camera_id, tick, track_id) GROUP BY ALL
