SELECT det_id, camera_id, tick, trunc(x1 + tile_x)::INT AS x1, trunc(y1 + tile_y)::INT AS y1,
       trunc(x2 + tile_x)::INT AS x2, trunc(y2 + tile_y)::INT AS y2, score, label
FROM detections WHERE class_id = 8 AND score >= 0.35
