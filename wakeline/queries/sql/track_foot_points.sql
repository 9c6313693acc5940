-- uses: seen_boxes
SELECT camera_id, tick, track_id, ts, trunc(x1 * scale)::INT AS x1, trunc(y1 * scale)::INT AS y1,
       trunc(x2 * scale)::INT AS x2, trunc(y2 * scale)::INT AS y2, (x1 + x2) / 2 * scale AS foot_x,
       y2 * scale AS foot_y, score, 'boat' AS label
FROM seen_boxes
