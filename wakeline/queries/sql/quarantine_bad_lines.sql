-- uses: log_fields
WITH checked AS (
    SELECT feed, seq, CASE
        WHEN value IS NULL OR regexp_full_match(value, '[ \t]*') THEN 'blank'
        WHEN record IS NULL THEN 'not_object'
        WHEN len(list_filter(if(feed = 'ships', ['track_id', 'enter_total', 'exit_total'], ['weather_code']),
                             lambda k: texts[k] IS NOT NULL AND wholes[k] IS NULL)) > 0 THEN 'bad_number'
        WHEN feed = 'weather' AND len(list_filter(
            ['wave_height', 'temperature_2m', 'precipitation', 'visibility', 'wind_speed_10m', 'wind_gusts_10m'],
            lambda k: texts[k] IS NOT NULL AND numbers[k] IS NULL)) > 0 THEN 'bad_number'
        WHEN coalesce(texts['location'], '') = '' THEN 'no_location'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN texts['stream'] <> feed THEN 'wrong_stream'
        WHEN feed = 'ships' AND coalesce(texts['event'], '') NOT IN ('enter', 'exit') THEN 'bad_event'
        WHEN texts['location'] NOT IN (SELECT name FROM harbors) THEN 'unknown_location'
    END AS reason, value
    FROM log_fields
)
SELECT * FROM checked WHERE reason IS NOT NULL
