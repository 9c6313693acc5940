-- uses: merge_tile_detections, camera_frames
WITH RECURSIVE boxes AS MATERIALIZED (
    SELECT *, (x2 - x1)::BIGINT * (y2 - y1) AS area
    FROM merge_tile_detections JOIN camera_frames USING (camera_id, tick) WHERE error IS NULL
), links AS MATERIALIZED (
    SELECT a.det_id AS earlier, b.det_id AS later,
           greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)::BIGINT
               * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS shared,
           shared / (a.area + b.area - shared) AS overlap
    FROM boxes a JOIN boxes b ON b.camera_id = a.camera_id AND b.tick = a.next_tick
    WHERE shared > 0 AND overlap >= 0.2
    QUALIFY row_number() OVER (PARTITION BY earlier ORDER BY overlap DESC, later) = 1
        AND row_number() OVER (PARTITION BY later ORDER BY overlap DESC, earlier) = 1
), chains AS (
    SELECT det_id, det_id AS first_det_id, 1::BIGINT AS point_no FROM boxes
    WHERE det_id NOT IN (SELECT later FROM links)
    UNION ALL
    SELECT later, first_det_id, point_no + 1 FROM chains JOIN links ON earlier = det_id
)
SELECT det_id, camera_id, tick, x1, y1, x2, y2, first_det_id, point_no FROM boxes JOIN chains USING (det_id)
