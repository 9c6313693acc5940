-- uses: track_foot_points, zone_edges
WITH sides AS (
    SELECT *, (xb - xa) * (foot_y - ya) - (yb - ya) * (foot_x - xa) AS side
    FROM track_foot_points JOIN zone_edges USING (camera_id)
), hits AS (
    SELECT camera_id, tick, track_id, zone FROM sides GROUP BY camera_id, tick, track_id, zone
    HAVING bool_or(side = 0 AND foot_x BETWEEN least(xa, xb) AND greatest(xa, xb)
                            AND foot_y BETWEEN least(ya, yb) AND greatest(ya, yb))
        OR count(*) FILTER ((ya > foot_y) <> (yb > foot_y) AND side * (yb - ya) > 0) % 2 = 1
)
SELECT camera_id, tick, track_id, foot_x, foot_y, coalesce(max(zone), 'unknown') AS zone
FROM track_foot_points LEFT JOIN hits USING (camera_id, tick, track_id) GROUP BY ALL
