-- uses: filter_detections, box_overlaps
SELECT * EXCLUDE (label) FROM filter_detections WHERE det_id NOT IN (
    SELECT det_id FROM box_overlaps
    WHERE shared / (area + other_area - shared) >= 0.5
      AND (other_score > score OR other_score = score AND other_id < det_id))
