-- uses: seen_boxes
WITH RECURSIVE ends AS (
    SELECT camera_id, track_id, first_tick, max(tick) AS last_tick, arg_min(ts, tick) AS first_ts,
           arg_max(ts, tick) AS last_ts, arg_min((x1 + x2) / 2, tick) AS first_x, arg_min(y2, tick) AS first_y,
           arg_max((x1 + x2) / 2, tick) AS last_x, arg_max(y2, tick) AS last_y
    FROM seen_boxes GROUP BY ALL
), joins AS (
    SELECT a.camera_id, a.track_id AS from_track, a.first_tick AS from_tick, b.track_id, b.first_tick,
           (b.first_x - a.last_x) ^ 2 + (b.first_y - a.last_y) ^ 2 AS squared
    FROM ends a JOIN ends b ON a.camera_id = b.camera_id AND b.first_tick > a.last_tick
                           AND b.first_ts BETWEEN a.last_ts AND a.last_ts + INTERVAL 3 SECOND
    WHERE squared <= 3600
    QUALIFY row_number() OVER (PARTITION BY a.camera_id, a.track_id, a.first_tick
                               ORDER BY squared, b.first_tick, b.track_id) = 1
        AND row_number() OVER (PARTITION BY b.camera_id, b.track_id, b.first_tick
                               ORDER BY squared, a.first_tick, a.track_id) = 1
), chains AS (
    SELECT camera_id, track_id, first_tick, track_id AS root_track_id, first_tick AS root_first_tick,
           1::BIGINT AS piece_no
    FROM ends ANTI JOIN joins USING (camera_id, track_id, first_tick)
    UNION ALL
    SELECT j.camera_id, j.track_id, j.first_tick, root_track_id, root_first_tick, piece_no + 1
    FROM chains c JOIN joins j ON j.camera_id = c.camera_id AND from_track = c.track_id AND from_tick = c.first_tick
)
SELECT * FROM chains
