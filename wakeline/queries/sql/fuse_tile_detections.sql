-- uses: filter_detections, box_overlaps
WITH RECURSIVE matches AS MATERIALIZED (
    SELECT det_id, other_id FROM box_overlaps WHERE 2 * shared >= least(area, other_area)
), reached AS (
    SELECT det_id, det_id AS member FROM filter_detections
    UNION
    SELECT r.det_id, other_id FROM reached r JOIN matches m ON m.det_id = r.member
)
SELECT first(det_id ORDER BY score DESC, det_id) AS det_id, camera_id, tick, min(x1) AS x1, min(y1) AS y1,
       max(x2) AS x2, max(y2) AS y2, max(score) AS score, count(*) AS boxes
FROM filter_detections JOIN (SELECT det_id, min(member) AS boat FROM reached GROUP BY det_id) USING (det_id)
GROUP BY camera_id, tick, boat
