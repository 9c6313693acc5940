-- The gate's events of cameras with a known harbor.
-- uses: gate_crossings, resolve_camera_locations
SELECT camera_id, location, ts, date_trunc('hour', ts) AS hour, event
FROM gate_crossings JOIN resolve_camera_locations USING (camera_id) WHERE status = 'ok'
