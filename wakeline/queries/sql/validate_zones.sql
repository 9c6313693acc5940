-- uses: zone_edges
WITH points AS (
    SELECT camera_id, point_no::INT AS point_no, point.expected_zone, point.x, point.y
    FROM (SELECT camera_id, generate_subscripts(calibration, 1) AS point_no, unnest(calibration) AS point FROM cameras)
), sides AS (
    SELECT *, (xb - xa) * (y - ya) - (yb - ya) * (x - xa) AS side
    FROM points JOIN zone_edges USING (camera_id) WHERE isfinite(x) AND isfinite(y)
), hits AS (
    SELECT camera_id, point_no, zone FROM sides GROUP BY camera_id, point_no, zone
    HAVING bool_or(side = 0 AND x BETWEEN least(xa, xb) AND greatest(xa, xb)
                            AND y BETWEEN least(ya, yb) AND greatest(ya, yb))
        OR count(*) FILTER ((ya > y) <> (yb > y) AND side * (yb - ya) > 0) % 2 = 1
), placed AS (
    SELECT camera_id, point_no, expected_zone, x, y, coalesce(max(zone), 'unknown') AS zone
    FROM points LEFT JOIN hits USING (camera_id, point_no) GROUP BY ALL
)
SELECT *, zone IS NOT DISTINCT FROM expected_zone AS ok, bool_and(ok) OVER (PARTITION BY camera_id) AS camera_ok
FROM placed
