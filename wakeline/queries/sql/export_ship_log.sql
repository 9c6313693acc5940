-- uses: ships
SELECT DISTINCT seq, replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp,
       json_object('location', location, 'timestamp', timestamp, 'event', event, 'track_id', track_id,
                   'zone_from', zone_from, 'zone_to', zone_to, 'enter_total', enter_total, 'exit_total', exit_total,
                   'stream', stream)::VARCHAR AS value
FROM ships
