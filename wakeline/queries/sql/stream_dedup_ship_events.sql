-- uses: parse_ship_log
SELECT DISTINCT location, ts, event, track_id FROM parse_ship_log JOIN ship_log USING (seq)
WHERE location IS NOT NULL AND event IN ('enter', 'exit') AND abs(epoch_us(logged_at) - epoch_us(ts)) <= 3600000000
