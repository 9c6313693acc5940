-- uses: log_fields
WITH latest AS (
    SELECT texts['location'] AS location, seq, texts['timestamp'] AS timestamp,
           concat_ws(',', if(texts['timestamp'] IS NULL, 'timestamp', NULL),
                          if(texts['temperature_2m'] IS NULL, 'temperature_2m', NULL),
                          if(texts['wave_height'] IS NULL, 'wave_height', NULL)) AS missing
    FROM log_fields WHERE feed = 'weather'
    QUALIFY row_number() OVER (PARTITION BY texts['location'] ORDER BY seq DESC) = 1
)
SELECT harbor_id, name AS location,
       CASE WHEN seq IS NULL THEN 'no_record' WHEN missing = '' THEN 'ok' ELSE 'missing_fields' END AS status,
       seq, timestamp, missing
FROM harbors LEFT JOIN latest ON latest.location = harbors.name
