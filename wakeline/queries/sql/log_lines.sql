-- The lines of both logs; `record` is set for those that are one JSON object.
SELECT feed, seq, make_timestamp(epoch_us(logged_at)) AS logged_at, value,
       CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS record
FROM (SELECT 'ships' AS feed, * FROM ship_log UNION ALL SELECT 'weather', * FROM weather_log)
