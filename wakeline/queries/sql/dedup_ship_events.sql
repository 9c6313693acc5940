-- uses: ships
SELECT min(seq) AS seq, stream, location, ts, event, track_id, zone_from, zone_to, enter_total, exit_total,
       count(DISTINCT seq) AS deliveries, count(*) AS copies
FROM ships GROUP BY ALL
