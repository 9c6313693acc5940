-- uses: crossings, labelled_readings
SELECT DISTINCT s.seq AS ship_seq, w.seq AS weather_seq, location, track_id, s.ts AS exit_ts, w.ts AS weather_ts
FROM crossings s JOIN labelled_readings w USING (location)
WHERE event = 'exit' AND rule_suitable = 0 AND w.ts > s.ts AND w.ts <= s.ts + INTERVAL 30 MINUTE
