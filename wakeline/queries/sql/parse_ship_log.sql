-- uses: log_fields
SELECT seq, texts['stream'] AS stream, texts['location'] AS location, texts['timestamp'] AS timestamp,
       texts['event'] AS event, wholes['track_id'] AS track_id, texts['zone_from'] AS zone_from,
       texts['zone_to'] AS zone_to, wholes['enter_total'] AS enter_total, wholes['exit_total'] AS exit_total, ts
FROM log_fields WHERE feed = 'ships'
