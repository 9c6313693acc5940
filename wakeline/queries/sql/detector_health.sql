-- uses: camera_frames, filter_detections
WITH busy AS (
    SELECT camera_id, tick, true AS has_boat FROM filter_detections UNION SELECT camera_id, tick, true FROM track_boxes
)
SELECT camera_id, ts::DATE AS day, count(*) AS frames, count(error) AS failed_frames,
       count(*) FILTER (error IS NULL AND has_boat IS NULL) AS empty_frames,
       count(*) FILTER (inference_ms > 1000 / 15) AS slow_frames, avg(inference_ms) AS mean_ms,
       max(inference_ms) AS max_ms
FROM camera_frames LEFT JOIN busy USING (camera_id, tick) GROUP BY ALL
