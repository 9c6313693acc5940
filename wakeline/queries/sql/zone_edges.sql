-- Every edge of every mouth and inner polygon.
SELECT camera_id, zone, vertices[i].x::DOUBLE AS xa, vertices[i].y::DOUBLE AS ya,
       vertices[i % len(vertices) + 1].x::DOUBLE AS xb, vertices[i % len(vertices) + 1].y::DOUBLE AS yb
FROM (SELECT *, generate_subscripts(vertices, 1) AS i FROM zones WHERE zone IN ('mouth', 'inner'))
