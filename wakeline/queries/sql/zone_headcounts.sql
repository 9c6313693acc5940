-- uses: camera_frames, classify_zones
WITH counted AS (
    SELECT camera_id, tick, ts, count(*) FILTER (zone = 'mouth') AS in_mouth,
           count(*) FILTER (zone = 'inner') AS in_inner
    FROM camera_frames LEFT JOIN classify_zones USING (camera_id, tick)
    WHERE error IS NULL AND camera_id IN (SELECT camera_id FROM track_boxes) GROUP BY ALL
)
SELECT camera_id, date_trunc('minute', ts) AS minute, count(*) AS frames, avg(in_mouth) AS mean_mouth,
       max(in_mouth) AS max_mouth, avg(in_inner) AS mean_inner, max(in_inner) AS max_inner
FROM counted GROUP BY ALL
