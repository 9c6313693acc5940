-- Each log line with maps from its keys to their last value as text, as an integer and as a number.
-- uses: log_lines
WITH members AS (
    SELECT l.feed, l.seq, m.key, m.value ->> '$' AS text,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT') THEN try_cast(m.value ->> '$' AS INTEGER) END AS whole,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(m.value ->> '$' AS DOUBLE) END AS number
    FROM log_lines l, json_each(l.record) m
    QUALIFY row_number() OVER (PARTITION BY l.feed, l.seq, m.key ORDER BY m.id DESC) = 1
), maps AS (
    SELECT feed, seq, map_from_entries(list((key, text))) AS texts, map_from_entries(list((key, whole))) AS wholes,
           map_from_entries(list((key, number))) AS numbers
    FROM members GROUP BY feed, seq
), timed AS (
    SELECT *, regexp_extract(
        texts['timestamp'],
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['day', 'clock', 'seconds', 'fraction', 'sign', 'hours', 'minutes']) AS t
    FROM log_lines LEFT JOIN maps USING (feed, seq)
)
SELECT * EXCLUDE (t),
       try_cast(t.day || ' ' || t.clock || ':' || rpad(t.seconds, 2, '0') || '.' || rpad(t.fraction, 6, '0')
                AS TIMESTAMP)
       - to_minutes(coalesce(try_cast(t.sign || t.hours AS INT) * 60 + try_cast(t.sign || t.minutes AS INT), 0)) AS ts
FROM timed
