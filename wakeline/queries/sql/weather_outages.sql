-- uses: readings, ships
WITH gaps AS (
    SELECT location, ts AS last_before, lead(ts) OVER (PARTITION BY location ORDER BY ts) AS first_after
    FROM readings WHERE ts IS NOT NULL AND location IS NOT NULL
    QUALIFY first_after > last_before + INTERVAL 30 MINUTE
)
SELECT g.location, last_before, first_after, (epoch_us(first_after) - epoch_us(last_before)) // 60000000 AS minutes,
       count(s.seq) AS events
FROM gaps g LEFT JOIN ships s ON s.location = g.location AND s.ts > last_before AND s.ts < first_after
GROUP BY ALL
