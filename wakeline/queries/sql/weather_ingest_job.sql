-- A local time takes the offset of a day before it, unless only the offset of a day after gives that clock time.
-- uses: fetch_weather
WITH answers AS (
    SELECT harbor_id, polled_at, unnest([1, 2]) AS layer, unnest([forecast_body, marine_body]) AS body
    FROM fetch_weather WHERE outcome IN ('forecast_only', 'complete')
), members AS (
    SELECT harbor_id, polled_at, m.key, m.value ->> '$' AS text,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(m.value ->> '$' AS DOUBLE) END AS number
    FROM answers, json_each(body, '$.current') m WHERE m.key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY harbor_id, polled_at, m.key ORDER BY layer DESC, m.id DESC) = 1
), merged AS (
    SELECT harbor_id, polled_at, map_from_entries(list((key, number))) AS n,
           regexp_extract(max(text) FILTER (key = 'time'),
                          '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?$',
                          ['minutes', 'seconds', 'shift']) AS t
    FROM members GROUP BY harbor_id, polled_at
), clocks AS (
    SELECT *, try_cast(t.minutes || if(t.seconds = '', ':00', t.seconds) AS TIMESTAMP) AS clock,
           timezone(timezone, clock - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_old_offset,
           timezone(timezone, clock + INTERVAL 24 HOUR) - INTERVAL 24 HOUR AS by_new_offset
    FROM merged JOIN harbors USING (harbor_id)
), timed AS (
    SELECT *, make_timestamp(epoch_us(CASE
        WHEN t.shift <> '' THEN try_cast(clock::VARCHAR || t.shift AS TIMESTAMPTZ)
        WHEN timezone(timezone, by_old_offset) <> clock AND timezone(timezone, by_new_offset) = clock THEN by_new_offset
        ELSE by_old_offset END)) AS ts
    FROM clocks
)
SELECT harbor_id, polled_at, 'weather' AS stream, name AS location,
       replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp,
       n['wave_height'] AS wave_height, n['temperature_2m'] AS temperature_2m,
       if(map_contains(n, 'precipitation'), n['precipitation'], 0) AS precipitation,
       if(n['weather_code'] = trunc(n['weather_code']), try_cast(n['weather_code'] AS INT), NULL) AS weather_code,
       n['visibility'] AS visibility, n['wind_speed_10m'] AS wind_speed_10m,
       CASE n['is_day'] WHEN 1 THEN 'day' WHEN 0 THEN 'night' END AS day_or_night,
       n['wind_gusts_10m'] AS wind_gusts_10m
FROM timed WHERE ts IS NOT NULL
