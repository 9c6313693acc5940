-- Every ordered pair of different boat boxes of one frame that share some area.
-- uses: filter_detections
SELECT a.det_id, a.score, b.det_id AS other_id, b.score AS other_score,
       (a.x2 - a.x1)::BIGINT * (a.y2 - a.y1) AS area, (b.x2 - b.x1)::BIGINT * (b.y2 - b.y1) AS other_area,
       (least(a.x2, b.x2) - greatest(a.x1, b.x1))::BIGINT * (least(a.y2, b.y2) - greatest(a.y1, b.y1)) AS shared
FROM filter_detections a JOIN filter_detections b USING (camera_id, tick)
WHERE a.det_id <> b.det_id AND least(a.x2, b.x2) > greatest(a.x1, b.x1) AND least(a.y2, b.y2) > greatest(a.y1, b.y1)
