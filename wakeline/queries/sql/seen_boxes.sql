-- Distinct tracker boxes of good frames in whole pixels, with their frame and their episode's first tick.
-- uses: camera_frames
WITH boxes AS (
    SELECT f.*, track_id, trunc(x1) AS x1, trunc(y1) AS y1, trunc(x2) AS x2, trunc(y2) AS y2, score,
           place - row_number() OVER (PARTITION BY camera_id, track_id ORDER BY tick) AS run
    FROM (SELECT DISTINCT * FROM track_boxes) JOIN camera_frames f USING (camera_id, tick) WHERE error IS NULL
)
SELECT *, min(tick) OVER (PARTITION BY camera_id, track_id, run) AS first_tick FROM boxes
